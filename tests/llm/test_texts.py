"""Text operators on small made-up tables, with odd rows: NULL, empty and repeated texts, and clashing column names."""

import os
import textwrap
from importlib import resources

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from repopulse.llm import decontamination, html_text, language, licences, near_duplicates, packing, quality, words


def prose(seed: int, size: int, letters: str = "abcdefghij") -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list(letters), rng.integers(2, 8))) for _ in range(size))


def documents(spark, texts):
    """A table whose other columns have names that the operators use inside."""
    return spark.createDataFrame([(k, t, "x", k) for k, t in enumerate(texts)], "doc_id long, text string, id string, score long")


def edited(text: str, every: int) -> str:
    return " ".join(f"new{k}" if k % every == every // 2 else w for k, w in enumerate(text.split()))


@pytest.mark.parametrize("chunk_bytes", [3000, near_duplicates.CHUNK_BYTES])
def test_near_duplicate_classes_match_brute_force(spark, monkeypatch, chunk_bytes):
    monkeypatch.setattr(near_duplicates, "CHUNK_BYTES", chunk_bytes)
    base = [prose(k, 200) for k in range(12)]
    texts = base + [edited(t, 60) for t in base[:6]] + [edited(t, 10) for t in base[:6]] + [base[0].upper() + "!"] * 40 + [edited(base[1], 50 + k) for k in range(30)]
    texts += [None, "", "...", "short", "short", " ".join(["again and again we say"] * 60), prose(99, 30_000)]
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()}
    bags = [near_duplicates.weighted(words.shingles(words.word_ids(t), 5)) for t in texts]
    classes = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if len(bags[a][0]) and len(bags[b][0]) and near_duplicates.probability_jaccard(bags[a], bags[b]) >= 0.8:
                low, high = sorted((classes[a], classes[b]))
                classes = [low if c == high else c for c in classes]
    assert found == dict(enumerate(classes))


def test_signatures_estimate_the_weighted_similarity():
    rng, ids = np.random.default_rng(3), words.mixed(np.arange(1, 401, dtype=np.uint64))
    a, b = (ids[:300], rng.uniform(0.5, 3, 300)), (ids[60:], rng.uniform(0.5, 3, 340))
    sets = [near_duplicates.prob_minhash(np.concatenate([a[0], b[0]]) + np.uint64(s), np.concatenate([a[1], b[1]]), np.repeat([0, 1], [300, 340]), 2) for s in range(0, 40_000, 1000)]
    order = [np.argsort(x[0]) for x in (a, b)]
    exact = near_duplicates.probability_jaccard((a[0][order[0]], a[1][order[0]]), (b[0][order[1]], b[1][order[1]]))
    assert abs(np.mean([(s[0] == s[1]).mean() for s in sets]) - exact) < 0.03


def test_leaks_are_found_whole_and_clean_documents_are_not(spark):
    items = spark.createDataFrame([(k, prose(k, 30).capitalize() + ". " + prose(50 + k, 8).capitalize() + ".") for k in range(30)] + [(30, None), (31, "")], "item_id long, text string")
    texts = [r.text for r in items.orderBy("item_id").limit(3).collect()]
    docs = documents(spark, [prose(100, 500) + " " + texts[0].upper() + " " + prose(101, 500), texts[1], texts[2].split(".")[0], prose(102, 900), None, "", texts[1] + " " + texts[1]])
    found = decontamination.contaminated(docs, decontamination.question_and_answer(items))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(0, 0), (1, 1), (6, 1)]
    assert decontamination.contaminated(docs, decontamination.question_and_answer(items.limit(0))).count() == 0


def test_search_finds_every_item_at_the_threshold():
    index = decontamination.ItemIndex([(k, prose(k, 20, "abcd"), prose(90 + k, 5, "abcd")) for k in range(60)])
    for seed in range(30):
        terms = np.unique(np.random.default_rng(seed).integers(0, len(index.terms), 60))
        scores = np.zeros(len(index.entries))
        for t in terms:
            np.add.at(scores, index.postings[t][0], index.postings[t][1])
        assert set(index.search(terms, 0.2)) == set(np.flatnonzero(scores >= 0.2))


def test_the_index_grows_with_its_items_alone():
    items = [(k, " ".join(f"w{k}x{j}" for j in range(8)), f"a{k} b{k}") for k in range(3000)]
    index = decontamination.ItemIndex(items)
    assert len(index.block_most) <= sum(len(p[0]) for p in index.postings) == 30_000
    assert list(index.hits(items[77][1] + " " + items[77][2], 0.7)) == [77]


def test_quality_is_learned_and_holds_out_of_sample(spark):
    texts = [prose(k, 60).capitalize() + "." if k % 3 else prose(k, 60).upper().replace(" ", " %% ") for k in range(300)] + [None, ""]
    docs = documents(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("quality"))
    model = quality.fit_quality(docs, labels.where("doc_id < 200"), metadata=("score",))
    rows = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert np.mean([(rows[k] > 0.5) == bool(k % 3) for k in range(200, 300)]) > 0.95
    assert len(rows) == 302 and all(0 <= score <= 1 for score in rows.values())
    empty = quality.fit_quality(docs, labels.limit(0))
    assert {round(r.score, 3) for r in quality.score_quality(docs, empty).collect()} == {0.5}


def test_languages_are_learned_and_texts_without_letters_are_not_guessed(spark):
    texts = [prose(k, 40, "aeiourst" if k % 2 else "kwzxyéoj") for k in range(200)] + [None, "", "123 %%"]
    docs = documents(spark, texts).withColumn("lang", F.when(F.col("doc_id") < 100, F.when(F.col("doc_id") % 2 == 1, "xa").otherwise("xb")))
    rows = {r.doc_id: r for r in language.identify_languages(docs, language.fit_languages(docs)).collect()}
    assert all(rows[k].lang_pred == ("xa" if k % 2 else "xb") for k in range(200))
    assert [(rows[k].lang_pred, rows[k].score) for k in (200, 201, 202)] == [("und", 0.0)] * 3
    assert {r.lang_pred for r in language.identify_languages(docs, language.fit_languages(docs.limit(0))).collect()} == {"und"}


def test_pieces_cover_every_token_once_without_padding(spark):
    docs = documents(spark, [prose(k, 10 + 37 * k) for k in range(60)] + [None, "", "tail <|endoftext|>"])
    rows = packing.pack_documents(docs).toPandas()
    for _, pieces in rows.sort_values("start").groupby("doc_id"):
        assert pieces["start"].tolist() == [0, *pieces["length"].cumsum()[:-1]] and pieces["length"].sum() == pieces["doc_tokens"].iloc[0]
    for _, pieces in rows.sort_values("offset").groupby("sequence_id"):
        total = pieces["length"].sum()
        assert pieces["offset"].tolist() == [0, *pieces["length"].cumsum()[:-1]] and total <= 2048 and total & (total - 1) == 0
    assert rows["doc_id"].nunique() == 63 and set(rows[rows["doc_id"] == 60]["doc_tokens"]) == {1}


def test_ids_are_those_of_the_tokenizer_whatever_the_white_space():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    exact = Tokenizer.from_file(path + ".json")
    for text in (prose(1, 300), "a" + " " * 1_000_000 + "b\n\n\tc", "\n" * 50 + "é", "", "tail <|endoftext|> more"):
        assert packing.token_ids(text, path + ".tiktoken") == exact.encode(text, add_special_tokens=False).ids


def test_scores_equal_the_sum_over_all_pairs():
    rng = np.random.default_rng(8)
    stats, slots = rng.random((3, 2)), [np.array(s, np.int32) for s in ([1, 5, 9], [], [7])]
    size = quality.WORD_SLOTS + 2 * (quality.BINS + 1)
    model = quality.FactorisationMachine(np.sort(rng.random((2, quality.BINS - 1))), 0.3, rng.normal(size=size), rng.normal(size=(size, 4)))
    names, values, starts = model.inputs(slots, stats)
    found, _ = model.margins(names, values, starts)
    for k, part in enumerate(np.split(np.arange(len(names)), starts[1:])):
        pairs = sum(values[a] * values[b] * (model.vectors[names[a]] @ model.vectors[names[b]]) for a in part for b in part if a < b)
        assert found[k] == pytest.approx(0.3 + (model.weights[names[part]] * values[part]).sum() + pairs, abs=1e-5)


def test_licences_match_whatever_their_spelling(spark):
    known = licences.known_licences(spark)
    mit = known.where("licence_id = 'MIT'").orderBy(F.length("text").desc()).first().text
    docs = documents(spark, [mit.upper().replace("SUBLICENSE", "sub-licence").replace("<YEAR>", "2020 x"), mit + " more", None, "", "a\nReleased under the MIT licence\nb"])
    rows = {r.doc_id: (r.licence_id, r.notices) for r in licences.find_licences(docs, known).collect()}
    assert rows == {0: ("MIT", []), 1: (None, []), 2: (None, []), 3: (None, []), 4: (None, ["MIT"])}


def test_whole_licences_are_known_with_and_without_their_advice(spark):
    folder = resources.files("repopulse.llm").joinpath("licences")
    gpl, apache = (folder.joinpath(f"{name}.txt").read_text("utf-8") for name in ("GPL-3.0-only", "Apache-2.0"))
    assert len(gpl) > 30_000 and len(apache) > 10_000
    header = '// Licensed under the Apache License, Version 2.0 (the "License");\n// you may not use this file except in compliance with the License.'
    docs = documents(spark, [gpl, apache, gpl.partition("How to Apply")[0], apache.partition("APPENDIX")[0], gpl[:20_000], header])
    rows = {r.doc_id: (r.licence_id, r.notices) for r in licences.find_licences(docs, licences.known_licences(spark)).collect()}
    assert [rows[k][0] for k in range(6)] == ["GPL-3.0-only", "Apache-2.0", "GPL-3.0-only", "Apache-2.0", None, None]
    assert rows[5][1] == ["Apache-2.0"]


def test_licences_keep_their_words_wherever_lines_break():
    for file in resources.files("repopulse.llm").joinpath("licences").iterdir():
        text = file.read_text("utf-8")
        for width in range(75, 121, 5):
            wrapped = "\n".join(textwrap.fill(line, width, break_long_words=False, break_on_hyphens=False) for line in text.split("\n"))
            assert licences.canonical(wrapped)[0] == licences.canonical(wrapped.upper())[0] == licences.canonical(text)[0], (file.name, width)
    for line in ("Copyright 2020 Jane Doe", "(c) Jane Doe", "# Copyright (C) <year> <owner>", "© Jane Doe", "copyright the Doe authors", "Copyright [yyyy] [name]"):
        assert licences.canonical(line) == ("", [])


def test_pages_keep_their_layout():
    page = """<head><title>no</title></head><p>one <b>two</b><p>three<br>four<ul><li>a<li>b<ol><li>x</ol></ul>
    <table><tr><th>Name<th>Qty<tr><td>apple pie<td>3</table><div style="display:none">no</div><script>no</script>&amp; end"""
    assert html_text.render(page) == "one two\n\nthree\nfour\n\n- a\n- b\n  1. x\n\nName       Qty\napple pie  3\n\n& end"
    assert html_text.render(None) == html_text.render("") == ""


def test_pages_keep_formulas_labels_and_rows_without_a_table():
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac></mrow><annotation>no</annotation></semantics></math>"
    assert html_text.render(f"<p>so {formula} holds") == "so x= 1 2 holds"
    drawing = '<svg><title>no</title><defs/><desc>no</desc><defs><text>no</text></defs><path d="M0"/><text x="1">Sales</text><text>Costs</text></svg>'
    assert html_text.render(f"<p>before{drawing}after") == "before\nSales\nCosts\nafter"
    assert html_text.render("a <svg><title/><path/></svg> b<svg/> c") == "a b c"
    assert html_text.render("<div><tr><td>text</td><td>more</td></tr></div>end") == "text  more\nend"


def test_pages_place_cells_that_span_others():
    page = "<table><tr><th colspan=2>Name of it<th>Qty<tr><td rowspan='2'>ab<td>c<td>3<tr><td>d<td>4<tr><td colspan=3>a long line below all</table>"
    assert html_text.render(page) == "Name of it  Qty\nab  c       3\n    d       4\na long line below all"


def test_pages_count_lists_from_where_they_start():
    assert html_text.render("<ol start=5><li>a<li value='9'>b<li>c</ol><ol start=0><li>d</ol>") == "5. a\n9. b\n10. c\n\n0. d"


def test_pages_show_only_what_styles_leave_visible():
    assert html_text.render('<div style="visibility:hidden">no<p style="visibility:visible">yes</p>no</div><dialog>no</dialog><dialog open>too</dialog>') == "yes\n\ntoo"
    sheet = "<style>/* .d{display:none} */ .a, p.b {color: red; display: none} @media print {.c{display:none}} #q{visibility:hidden} .a i{display:none}</style>"
    body = '<p class="x a">no<p class=b>no<div class=b>1</div><p class=c>2<p id=q>no<p class=a style="display:block">3<p class=d><i>4</i>'
    assert html_text.render(sheet + body) == "1\n\n2\n\n3\n\n4"


def test_pages_hide_attributes_of_any_length():
    assert html_text.render(f'<div title="{"a" * 6000} > no">text</div><img src=\'data:{"b" * 200_000}>no\'>') == "text"
