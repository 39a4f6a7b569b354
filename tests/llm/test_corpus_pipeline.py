"""Stages of the corpus pipeline on a small made-up table with missing and repeated ids."""

import corpus_pipeline
from repopulse.sources.workspace import write_parquet
from tests.llm.test_texts import prose


def test_copies_and_leaks_go_whatever_their_ids(spark, tmp_path):
    item = prose(50, 30).capitalize() + ". " + prose(51, 8).capitalize() + "."
    texts = {name: prose(k, 100) for k, name in enumerate("abcd")} | {"leak": prose(8, 100) + " " + item, "leak 2": prose(9, 100) + " " + item}
    rows = [(None, "a"), (None, "a"), (7, "b"), (7, "b"), (7, "c"), (None, "d"), (9, "d"), (8, "d"), (None, "leak"), (7, "leak 2")]
    spark.createDataFrame([(i, texts[t], t, 100, "mine") for i, t in rows], "doc_id long, text string, name string, n_chars long, corpus_row string").coalesce(2).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, stages = spark.read.parquet(f"{tmp_path}/documents.parquet"), dict(corpus_pipeline.STAGES)
    for name in ("quality", "near_duplicates", "decontamination"):
        docs = write_parquet(stages[name](spark, docs, str(tmp_path)), f"{tmp_path}/{name}")
    assert {r.corpus_row for r in docs.collect()} == {"mine"}
    assert sorted((r.name, r.doc_id) for r in docs.collect()) == [("a", None), ("b", 7), ("c", 7), ("d", 8)]
