"""Archives, URL rules and vector joins on small made-up tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from repopulse.llm import near_vectors, url_filter, warc


def test_archives_return_what_was_written(spark, tmp_path):
    texts = ["<p>a</p>", "WARC/1.1\r\n\r\nWARC-Type: response\r\n\r\n", None, "", "é\r\n\r\n", "<p>a</p>", "<p>a</p>"]
    pages = spark.createDataFrame([(k, None if k == 3 else f"http://h.org/{k} x", t) for k, t in enumerate(texts)], "page_id long, url string, html string")
    warc.write_captures(pages, f"{tmp_path}/out")
    rows = warc.assemble_captures(warc.read_records(spark, f"{tmp_path}/out")).collect()
    found = {int(r.metadata[0].block.split(b"\r\n")[0].split()[1]): r.responses[0] for r in rows}
    assert all(len(r.requests) == len(r.responses) == len(r.metadata) == 1 for r in rows)
    assert {k: found[k].type for k in found} == {0: "response", 1: "response", 2: "response", 3: "revisit", 4: "response", 5: "revisit", 6: "revisit"}
    for k in (0, 1, 2, 4):
        assert found[k].block.partition(b"\r\n\r\n")[2] == (texts[k] or "").encode()
    assert found[5].refers_to == found[0].record_id and found[5].payload_digest == found[0].payload_digest


def record(name, kind, *others):
    """A made-up archive record that names others as concurrent."""
    fields = [f"WARC-Record-ID: {name}", f"WARC-Type: {kind}", *(f"WARC-Concurrent-To: {o}" for o in others), "Content-Length: 2"]
    return "\r\n".join(["WARC/1.1", *fields, "", "ab", "", ""])


def test_records_of_a_capture_find_each_other_in_either_direction(spark, tmp_path):
    written = [
        record("p1", "response", "q1"), record("q1", "request"), record("m1", "metadata", "p1"), record("m2", "metadata", "p1"),
        record("q2", "request"), record("m3", "metadata", "q2", "p2"), record("p2", "response"), record("m4", "metadata", "lost"), record("i", "warcinfo"),
    ]
    (tmp_path / "a.warc").write_bytes("".join(written).encode())
    rows = warc.assemble_captures(warc.read_records(spark, str(tmp_path))).collect()
    found = {r.capture: [[x.record_id for x in part] for part in (r.requests, r.responses, r.metadata)] for r in rows}
    assert found == {"p1": [["q1"], ["p1"], ["m1", "m2"]], "p2": [["q2"], ["p2"], ["m3"]], "lost": [[], [], ["m4"]]}


def test_archive_files_are_bounded_by_bytes(spark, tmp_path):
    pages = spark.createDataFrame([(k, "http://h.org/", f"{k:04d}" * 2500) for k in range(400)], "page_id long, url string, html string")
    warc.write_captures(pages, f"{tmp_path}/out", file_bytes=100_000)
    sizes = [sum(len(block) for _, block in warc.records(f.read_bytes())) for f in (tmp_path / "out").glob("*.gz")]
    assert sum(sizes) > 4_000_000 and max(sizes) < 300_000


def test_ranks_equal_a_dense_pagerank(spark):
    rng = np.random.default_rng(4)
    links = rng.integers(0, 4, (12, 12)) * (rng.random((12, 12)) < 0.3)
    np.fill_diagonal(links, 0)
    rows = [(f"h{a}", f"h{b}", int(links[a, b])) for a, b in zip(*np.nonzero(links))]
    seeds = rng.random(12) * (rng.random(12) < 0.4)
    found = url_filter.spread(spark.createDataFrame([(f"h{k}", float(w)) for k, w in enumerate(seeds)], "host string, weight double"), spark.createDataFrame(rows, "source string, target string, links long"), least=1e-7)
    shares = links / np.maximum(1, links.sum(1, keepdims=True))
    exact = np.linalg.solve(np.eye(12) - 0.7 * shares.T, 0.3 * seeds)
    ranks = {r.host: r["rank"] for r in found.collect()}
    assert [ranks.get(f"h{k}", 0.0) for k in range(12)] == pytest.approx(exact, abs=1e-6)


def test_distrust_reaches_distant_hosts(spark):
    chain = [(k, f"http://h{k}.net/1", f'<a href="http://h{k + 1}.net/">') for k in range(30)]
    pages = spark.createDataFrame([*chain, (30, "http://h30.net/", '<a href="http://bad.com/">'), (31, "http://bad.com/de/1", None)] * 2, "page_id long, url string, html string")
    found = url_filter.judge_urls(pages.withColumn("host", F.lit("x")).withColumn("trust", F.lit("y")), {"com/de/": "block"})
    assert found.count() == 64 and {r.verdict for r in found.collect()} == {"block"}


def test_rules_and_trust_decide(spark):
    link = '<a href="http://{}/x">'
    pages = spark.createDataFrame(
        [(0, "http://Good.org/a?b", link.format("friend.net")), (1, "http://bad.com/de/1", None), (2, "http://fan.net/1", link.format("BAD.com")), (3, "http://friend.net/", ""), (4, None, None), (5, "no host", "<p>")],
        "page_id long, url string, html string",
    )
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, {"org/": "allow", "com/de/": "block"}).collect()}
    assert rows == {
        0: ("good.org", "/a", "org/", "allow"), 1: ("bad.com", "/de/1", "com/de/", "block"), 2: ("fan.net", "/1", None, "block"),
        3: ("friend.net", "/", None, "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
    }


def test_distrust_does_not_fade_in_a_large_table(spark):
    blocked = [(k, f"http://bad{k}.com/de/1", None) for k in range(2000)]
    pages = spark.createDataFrame([*blocked, (2000, "http://fan.net/1", '<a href="http://bad0.com/x">')], "page_id long, url string, html string")
    fan = url_filter.judge_urls(pages, {"com/de/": "block"}).where("page_id = 2000").first()
    assert fan.verdict == "block" and fan.distrust == pytest.approx(0.3 * 0.7)


@pytest.mark.parametrize("noise", [0.01, 0.018])
def test_vector_links_match_brute_force(spark, noise):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 16)) / 4
    vectors = [centres[k % 40] + rng.normal(size=16) * noise for k in range(700)] + [centres[0]] * 5
    rows = [(k, k % 3, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(900, 1, None), (901, 1, [0.0] * 16), (902, 1, [float("nan")] * 16), (903, None, vectors[0].tolist()), (904, 1, []), (905, 1, [None] * 16)]
    found = {r.vec_id: r for r in near_vectors.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>")).collect()}
    units = np.stack(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.arange(len(vectors)) % 3
    linked = (units @ units.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    roots, _ = near_vectors.smallest_connected(linked, np.arange(len(vectors)), np.arange(len(vectors)))
    assert [found[k].n_links for k in range(len(vectors))] == linked.sum(1).tolist()
    assert [found[k].component_id for k in range(len(vectors))] == roots.tolist()
    assert all((found[k].n_links, found[k].component_id, found[k].kept) == (0, k, True) for k in range(900, 906))
