"""Periodic runs, exact duplicates and ranked search against brute force on small made-up tables."""

from collections import Counter
from hashlib import sha256
from math import floor, log

import numpy as np
import pytest
from pyspark.sql import functions as F

from repopulse.llm import exact_duplicates, jobs, periodic_runs, ranked_search
from tests.llm.test_texts import documents, prose


def runs_by_hand(words, least_words, least_periods):
    found = []
    for q in range(1, len(words) // least_periods + 1):
        start = 0
        for end in range(q, len(words) + 1):
            if end == len(words) or words[end] != words[end - q]:
                run = words[start:end]
                if len(run) >= max(least_words, least_periods * q) and not any(run[r:] == run[:-r] for r in range(1, q)):
                    found.append([start, len(run), q])
                start = end - q + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least_words, least_periods", [(2, 2), (5, 2), (6, 3), (24, 3)])
def test_runs_equal_brute_force(least_words, least_periods):
    rng = np.random.default_rng(least_words)
    for case in range(400):
        words = [str(w) for w in rng.integers(0, rng.integers(1, 4), rng.integers(0, 60))]
        if case % 2 and len(words) > 8:
            start, period = rng.integers(0, len(words) - 4), rng.integers(1, 7)
            words[start:] = [words[start + k % period] if start + k % period < len(words) else "x" for k in range(len(words) - start)]
        runs, _ = periodic_runs.runs_and_rest(" ".join(words), least_words, least_periods)
        assert runs.tolist() == runs_by_hand(words, least_words, least_periods)


def test_runs_leave_one_period(spark):
    chant = "row row row your boat"
    texts = [f"a\tb {' '.join([chant] * 9)} c", None, "", " \n", prose(1, 500), "no break " * 12, " ".join(["la"] * 50_000)]
    rows = {r.doc_id: r for r in periodic_runs.collapse_runs(documents(spark, texts)).collect()}
    assert [tuple(r) for r in rows[0].runs] == [(2, 45, 5)] and rows[0].collapsed == f"a b {chant} c"
    assert [(rows[k].runs, rows[k].collapsed) for k in (1, 2, 3)] == [([], "")] * 3
    assert rows[4].runs == [] and rows[4].collapsed == texts[4] and rows[5].runs == []
    assert [tuple(r) for r in rows[6].runs] == [(0, 50_000, 1)] and rows[6].collapsed == "la"
    assert periodic_runs.collapse_runs(documents(spark, texts).limit(0)).count() == 0


def test_summaries_name_the_run_with_most_periods(spark):
    text = " ".join(["a b"] * 12 + ["x"] + ["c"] * 24 + ["y"] + ["d"] * 24)
    first, second = (r.asDict() for r in jobs.run_summaries(documents(spark, [text, None])).orderBy("doc_id").collect())
    assert {k: first[k] for k in ("n_runs", "start", "length", "period", "exponent_milli")} == {"n_runs": 3, "start": 25, "length": 24, "period": 1, "exponent_milli": 24000}
    assert first["runs_sha256"] == sha256(b"0,24,2\n25,24,1\n50,24,1\n").hexdigest() and first["collapsed_sha256"] == sha256(b"a b x c y d").hexdigest()
    assert (second["n_runs"], second["start"], second["exponent_milli"], second["runs_sha256"]) == (0, None, None, sha256(b"").hexdigest())


@pytest.mark.parametrize("capacity", [2, 10_000])
def test_equal_texts_share_a_group(spark, capacity):
    texts = ["Aa", "aA", "Éa", "éa", None, "", "aa ", *(prose(k % 90, 20) for k in range(200)), *["hot " * 5000] * 300]
    docs = documents(spark, texts).union(spark.createDataFrame([(None, "aa", "x", 1), (3, "éa", "x", 1)], "doc_id long, text string, id string, score long"))
    groups: dict[str, list] = {}
    for r in docs.collect():
        groups.setdefault("".join(c.lower() if c.isascii() else c for c in r.text or ""), []).append(r.doc_id)
    expected = [
        (i, max((x for x in ids if x is not None), default=None), len(ids), i == max(x for x in ids if x is not None), sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for i in ids
    ]
    found = [tuple(r) for r in exact_duplicates.exact_duplicates(docs, capacity=capacity).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert exact_duplicates.exact_duplicates(docs.limit(0)).count() == 0


def test_full_buckets_split_and_others_stay(spark):
    crowded = [(k << 59, 1) for k in range(8)] + [((1 << 62) + k, 1) for k in range(3)]
    places, depth = exact_duplicates.directory(spark.createDataFrame(crowded, "key long, n int"), len(crowded), 4)
    sizes = Counter()
    found = {r.place: r.bucket for r in places.collect()}
    for key, _ in crowded:
        sizes[found[key >> (64 - depth)]] += 1
    assert depth == 2 + exact_duplicates.SPLITS and sum(sizes.values()) == len(crowded)
    assert max(sizes.values()) <= 4 and len(sizes) < len(found)


def ranking_by_hand(docs, items, most):
    """Scores of all documents for all items, from the definition."""
    words = {name: ranked_search.terms(text) for name, text in docs}
    words = {name: w for name, w in words.items() if w}
    total, every = len(words), sum(map(len, words.values()))
    holding, found = Counter(t for w in words.values() for t in set(w)), {}
    for item, text in items:
        scores = []
        for name, own in words.items():
            m, counts = 25 + 75 * len(own) * total // every, Counter(own)
            score = sum(floor(1000 * log((2 * total + 2) / (2 * holding[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in ranked_search.terms(text) if counts[t])
            scores += [(-score, name)] if score else []
        found |= {(item, k): (name, -score) for k, (score, name) in enumerate(sorted(scores)[:most], 1)}
    return found


@pytest.mark.parametrize("block_terms", [60, 8000])
def test_ranking_equals_brute_force(spark, monkeypatch, block_terms):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", block_terms)
    letters = ["abcd", "efgh", "Aéxy"]
    texts = [prose(k, 5 + k % 70, letters[k % 3]) for k in range(400)] + [prose(1, 40, "efgh")] * 30 + [None, "", "!?", prose(7, 40_000, "abcd")]
    items = [(k, prose(1000 + k, 12, letters[k % 3]) + " efgh efgh") for k in range(40)] + [(40, None), (41, "nowhere-to-be-found"), (42, "")]
    found = ranked_search.search_documents(documents(spark, texts).repartition(3), spark.createDataFrame(items, "item_id long, text string"), most=7)
    assert {(r.item_id, r.rank): (r.doc_id, r.score) for r in found.collect()} == ranking_by_hand(list(enumerate(texts)), items, 7)


def test_search_passes_over_what_cannot_rank():
    rng = np.random.default_rng(2)
    groups = [np.where(np.arange(90) // 30 == g, rng.integers(1, 9, (600, 90)), 0) for g in range(3)]
    items, docs = ranked_search.Hierarchy(np.concatenate([g[:32] for g in groups])), ranked_search.Hierarchy(np.concatenate(groups))
    best = ranked_search.Best.none(items, 5)
    scored = ranked_search.search(items, docs, np.arange(1800), best)
    exact = np.sort(np.where(items.order[:, None] >= 0, items.rows @ docs.rows.T, 0), 1)[:, :-6:-1]
    assert (best.scores == exact).all() and scored < 0.6 * 96 * 1800


def test_empty_tables_find_nothing(spark):
    docs, items = documents(spark, ["a b"]), spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert ranked_search.search_documents(docs.limit(0), items).count() == 0
    assert ranked_search.search_documents(docs, items.limit(0)).count() == 0
    assert ranked_search.search_documents(docs, items.where(F.lit(True))).columns == ["item_id", "rank", "doc_id", "score"]
