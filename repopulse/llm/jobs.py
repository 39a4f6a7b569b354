"""The operators applied to a folder of Parquet tables: jobs of the form ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm import decontamination, exact_duplicates, html_text, language, licences, near_duplicates, near_vectors, packing, periodic_runs, quality, ranked_search, url_filter, warc
from repopulse.sources.workspace import new_run_dir

#: Hosts and paths with a settled verdict.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(id_col: str, folds: int) -> Column:
    """A fixed fold for every id, whatever the size of the table."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(folds))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    items = decontamination.question_and_answer(_table(spark, data_dir, "benchmark"))
    return decontamination.contaminated(_table(spark, data_dir, "documents"), items)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.extract_text(_table(spark, data_dir, "pages"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by its host's trust."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents; a quarter of the ids is held out from training."""
    docs, held_out = _table(spark, data_dir, "documents"), _fold("doc_id", 4) == 2
    model = quality.fit_quality(docs, _table(spark, data_dir, "labels").where(~held_out), metadata=("n_chars",))
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted languages of all documents; a third of the ids is held out from training."""
    docs, held_out = _table(spark, data_dir, "documents"), _fold("doc_id", 3) == 1
    found = language.identify_languages(docs, language.fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token sequences for training, one row per piece."""
    return packing.pack_documents(_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, read these back and report each page's payload."""
    path = new_run_dir(spark, "archived_pages") + "/warc"
    warc.write_captures(_table(spark, data_dir, "pages"), path)
    captures = warc.assemble_captures(warc.read_records(spark, path, blocks=("metadata",)))
    response, about = F.get("responses", F.lit(0)), F.get("metadata", F.lit(0))["block"].cast("string")
    page_id, size, stored = (F.nullif(F.regexp_extract(about, rf"{name}: (-?\d+)", 1), F.lit("")).cast("long") for name in ("capture-id", "payload-bytes", "stored-as"))
    return captures.select(page_id.alias("page_id"), size.alias("payload_bytes"), response["payload_digest"].alias("payload_digest"), response["type"].alias("record_type"), stored.alias("refers_to"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that are a known licence text, and the licences that documents name."""
    return licences.find_licences(_table(spark, data_dir, "documents"), licences.known_licences(spark))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_duplicates.near_duplicate_classes(_table(spark, data_dir, "documents"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings with the same label."""
    return near_vectors.near_vectors(_table(spark, data_dir, "embeddings"))


def run_summaries(docs: DataFrame) -> DataFrame:
    """Per document, how many periodic runs it has, the one with most periods, and digests of all runs and of the text without their repeats."""
    found = periodic_runs.collapse_runs(docs)
    # Fractions are compared as products of whole numbers; of equal ones the first run stays.
    most = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, r: F.when(r.length * best.period > best.length * r.period, r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start.cast("string"), r.length.cast("string"), r.period.cast("string")), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period", F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document, and which one stays."""
    return exact_duplicates.exact_duplicates(_table(spark, data_dir, "documents"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
