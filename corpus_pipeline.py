"""From raw documents to training sequences, in stages.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that
the one before it kept.  All but the last return the columns of ``docs``; the
first adds a key for every row as the last column, under a name that is free,
because ids can be missing or repeated.  Later stages tell rows apart by that
column, so what a stage returns must be stored before the next one reads it.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm import decontamination, language, near_duplicates, packing, quality
from repopulse.sources.workspace import new_run_dir, publish, write_parquet

#: A document stays if it is likelier good than not, and if its language is this sure.
LEAST_QUALITY, LEAST_LANGUAGE = 0.5, 0.25


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, and give the others their row keys."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), metadata=("n_chars",))
    taken = {c.lower() for c in docs.columns}
    row = next(name for k in count() if (name := "corpus_row" + "_" * k) not in taken)
    return docs.where(quality.quality_of(docs, model) >= LEAST_QUALITY).withColumn(row, F.monotonically_increasing_id())


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in none of the languages that the corpus names."""
    found = language.language_of(docs["text"], language.fit_languages(docs))
    return docs.where(found["score"] >= LEAST_LANGUAGE)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each class of near duplicates; a missing id comes last."""
    row = docs.columns[-1]
    classes = publish(near_duplicates.near_duplicate_classes(docs, row).select(row, "class_id"), "corpus_pipeline", "classes")
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", row)
    firsts = classes.join(docs.select(row, "doc_id"), row).groupBy("class_id").agg(F.min(order)[row].alias(row))
    copies = classes.join(firsts.select(row), row, "left_anti").select(row)
    return docs.join(publish(copies, "corpus_pipeline", "copies"), row, "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    row, items = docs.columns[-1], decontamination.question_and_answer(spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    leaks = decontamination.contaminated(docs, items, row).select(row).distinct()
    return docs.join(publish(leaks, "corpus_pipeline", "leaks"), row, "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences, one row per piece."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each reading what the one before it wrote."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), new_run_dir(spark, "corpus_pipeline")
    for number, (name, stage) in enumerate(STAGES):
        docs = write_parquet(stage(spark, docs, data_dir), f"{folder}/{number}_{name}")
    return docs
