"""Near-duplicate documents by ProbMinHash signatures, banding and verification.

A document is a weighted set of shingles (runs of five words), a shingle that
occurs ``n`` times weighing ``1 + ln n``.  Two documents are near duplicates
if their probability Jaccard similarity is at least 0.8; for documents without
repeated shingles this is the usual Jaccard similarity.

1. Documents with the same words in the same order are one text.  Only one
   document of each text, the one with the smallest id, goes on.
2. ProbMinHash (Ertl, 2020) draws a signature whose positions agree between
   two texts with a probability equal to their similarity.  Texts that agree
   in a whole band of positions share a bucket.
3. Every bucket compares its smallest text with the others, which joins most
   groups of copies at a comparison per text and bucket.  Where this leaves a
   bucket in several components, its texts are compared across these, in chunks
   of bounded size that go to different tasks.  A pair is compared once, and
   not at all if links already connect it, and only links leave the task.  So
   no pair of different texts in a bucket goes untested unless it is connected.
4. The components of the verified links are the classes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import md5

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.llm.words import in_groups, mixed, shingles, word_ids
from repopulse.operators.graph import connected_components
from repopulse.sources.workspace import checkpointed, publish

#: Positions of a signature: a prime, so that steps of any length visit each position once.
POSITIONS = 127
#: Texts of a large bucket that a task compares with as many others at a time, and bytes of their shingles, unless one text has more.
CHUNK, CHUNK_BYTES = 128, 16 << 20
#: Positions in a band, of 21 bands: texts that are 0.8 alike share a bucket with probability 0.998.
BAND_ROWS = 6
_LAST = np.uint64(0xFFFFFFFFFFFFFFFF)


def prob_minhash(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, sets: int) -> np.ndarray:
    """Signatures of weighted sets, one row of POSITIONS winners per set.

    ``elements[i]`` (a 64-bit hash) belongs to set ``owner[i]`` with weight
    ``weights[i]``.  An element arrives at all positions in an order of its
    own, after exponential waiting times whose rate is its weight; the first
    arrival at a position wins it.  An element stops as soon as its next
    arrival would be later than the last position's winner, so that most
    elements make only a few steps.
    """
    first = np.full(sets * POSITIONS, _LAST)
    stride = elements % np.uint64(POSITIONS - 1) + np.uint64(1)
    at = mixed(elements + np.uint64(1)) % np.uint64(POSITIONS)
    name, base, time = elements >> np.uint64(32), owner.astype(np.uint64) * np.uint64(POSITIONS), np.zeros(len(elements))
    for step in range(POSITIONS):
        chance = ((mixed(elements ^ np.uint64((step + 2) * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(11)).astype(float) + 0.5) / 2.0**53
        time -= np.log(chance) / (weights * (POSITIONS - step))
        arrival = time.astype(np.float32).view(np.uint32).astype(np.uint64)
        np.minimum.at(first, (base + at).astype(np.int64), arrival << np.uint64(32) | name)
        on = arrival <= (first.reshape(sets, POSITIONS).max(1) >> np.uint64(32))[owner]
        elements, weights, owner, stride, at, name, base, time = (x[on] for x in (elements, weights, owner, stride, at, name, base, time))
        if not len(elements):
            break
        at = (at + stride) % np.uint64(POSITIONS)
    return (first & np.uint64(0xFFFFFFFF)).reshape(sets, POSITIONS)


def weighted(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles and their weights."""
    distinct, counts = np.unique(runs, return_counts=True)
    return distinct, 1 + np.log(counts)


def probability_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """The exact similarity of two weighted sets that signatures estimate.

    Each is a pair of distinct elements, sorted, and their weights.  The result
    is the sum over shared elements x of 1 / sum over all y of
    max(a(y) / a(x), b(y) / b(x)), with the weights a and b.
    """
    (names_a, wa), (names_b, wb) = a, b
    if (wa == 1).all() and (wb == 1).all():
        shared = len(np.intersect1d(names_a, names_b, assume_unique=True))
        return shared / max(1, len(names_a) + len(names_b) - shared)
    every = np.union1d(names_a, names_b)
    x, y = np.zeros(len(every)), np.zeros(len(every))
    x[np.searchsorted(every, names_a)], y[np.searchsorted(every, names_b)] = wa, wb
    shared = (x > 0) & (y > 0)
    if not shared.any():
        return 0.0
    ratio = np.divide(y, x, out=np.full(len(x), np.inf), where=x > 0)
    order = np.argsort(ratio, kind="stable")
    x, y, ratio, shared = x[order], y[order], ratio[order], shared[order]
    upto = np.searchsorted(ratio, ratio[shared], "right")
    sum_x, sum_y = np.append(0, np.cumsum(x)), np.append(0, np.cumsum(y))
    return float(np.sum(1 / (sum_x[upto] / x[shared] + (sum_y[-1] - sum_y[upto]) / y[shared])))


def _signed(frames: Iterator[pd.DataFrame], shingle_words: int) -> Iterator[pd.DataFrame]:
    bands = np.arange(POSITIONS // BAND_ROWS, dtype=np.uint64)
    for frame in frames:
        texts = frame["text"].to_numpy()
        for part in in_groups((len(t or "") for t in texts), 4_000_000):
            words = [word_ids(t) for t in texts[part]]
            bags = [weighted(shingles(w, shingle_words)) for w in words]
            owner = np.repeat(np.arange(len(bags)), [len(b[0]) for b in bags])
            signature = prob_minhash(np.concatenate([b[0] for b in bags]), np.concatenate([b[1] for b in bags]), owner, len(bags))
            buckets = np.tile(bands, (len(bags), 1))
            for row in range(BAND_ROWS):
                buckets = mixed(buckets * np.uint64(0x9E3779B97F4A7C15) + signature[:, row : len(bands) * BAND_ROWS : BAND_ROWS])
            yield pd.DataFrame({
                "id": frame["id"].to_numpy()[part],
                "same": [md5(w.tobytes()).digest() if len(w) else None for w in words],
                "buckets": [list(b.view(np.int64)) if len(w) else None for b, w in zip(buckets, words)],
            })


def _bags(frames: Iterator[pd.DataFrame], shingle_words: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        bags = [weighted((shingles(word_ids(t), shingle_words) >> np.uint64(32)).astype(np.uint32).view(np.int32)) for t in frame["text"]]
        yield pd.DataFrame({"id": frame["id"], "names": [b[0].tobytes() for b in bags], "weights": [b[1].astype(np.float32).tobytes() for b in bags]})


def _alike(frames: Iterator[pd.DataFrame], threshold: float) -> Iterator[pd.DataFrame]:
    for frame in frames:
        sides = [zip((np.frombuffer(x, np.int32) for x in frame[f"names_{s}"]), (np.frombuffer(x, np.float32) for x in frame[f"weights_{s}"])) for s in "ab"]
        near = [probability_jaccard(a, b) >= threshold for a, b in zip(*sides)]
        yield frame.loc[near, ["a", "b"]]


def _links(pairs: DataFrame, bags: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose texts are alike."""
    pairs = checkpointed(pairs.distinct())
    both = pairs.join(bags.toDF("a", "names_a", "weights_a"), "a").join(bags.toDF("b", "names_b", "weights_b"), "b")
    return checkpointed(both.mapInPandas(lambda f: _alike(f, threshold), "a long, b long"))


def _between(frames: Iterator[pd.DataFrame], threshold: float) -> Iterator[pd.DataFrame]:
    """Links between the components of two chunks of a bucket, enough to connect those that are alike."""
    for frame in frames:
        links = []
        for bucket, *sides in frame[["bucket", "texts_a", "texts_b"]].itertuples(index=False):
            (ids_a, parts_a, bands_a, bags_a), (ids_b, parts_b, bands_b, bags_b) = map(_unpacked, sides)
            for k, bag in enumerate(bags_a):
                # A pair that shares several buckets is compared in the first of them only.
                same = bands_b == bands_a[k]
                met = bands_a[k][same.argmax(1)] == bucket
                for other in np.flatnonzero(met & (parts_b != parts_a[k]) & (ids_b != ids_a[k])):
                    if parts_b[other] != parts_a[k] and probability_jaccard(bag, bags_b[other]) >= threshold:
                        links.append((ids_a[k], ids_b[other]))
                        joined = parts_b[other]
                        parts_b[parts_b == joined], parts_a[parts_a == joined] = parts_a[k], parts_a[k]
        yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _unpacked(texts: Iterable) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Ids, components, buckets and weighted shingles of a chunk."""
    texts = list(texts)
    bags = [(np.frombuffer(t["names"], np.int32), np.frombuffer(t["weights"], np.float32)) for t in texts]
    return np.array([t["id"] for t in texts]), np.array([t["component"] for t in texts]), np.stack([t["buckets"] for t in texts]), bags


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """The class of near duplicates of every document.

    Returns one row per document: ``id_col``, ``class_id`` (the smallest id of
    its class) and ``kept`` (whether it is that document).  Ids are unique
    longs.  A document whose text is NULL or has no word is a class of its
    own.  Other columns of ``docs`` are ignored, whatever their names.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = publish(texts.mapInPandas(lambda f: _signed(f, shingle_words), "id long, same binary, buckets array<long>"), "near_duplicates", "signatures")
    # Grouped tables are stored before they are joined back, so that Spark can split a hot key's rows.
    same = checkpointed(signed.where("same IS NOT NULL").groupBy("same").agg(F.min("id").alias("first")))
    membership = publish(signed.select("id", "same").join(same, "same", "left").select("id", F.coalesce("first", "id").alias("first")), "near_duplicates", "texts")

    firsts = signed.join(membership.where("id = first").select("id"), "id", "left_semi")
    listed = firsts.select("id", F.explode("buckets").alias("bucket"))
    shared = checkpointed(listed.groupBy("bucket").agg(F.min("id").alias("lead"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    members = publish(listed.join(shared, "bucket"), "near_duplicates", "buckets")

    compared = publish(members.select("id").distinct(), "near_duplicates", "compared")
    bags = publish(texts.join(compared, "id", "left_semi").mapInPandas(lambda f: _bags(f, shingle_words), "id long, names binary, weights binary"), "near_duplicates", "bags")

    links = _links(members.where("id > lead").select(F.col("lead").alias("a"), F.col("id").alias("b")), bags, threshold)
    classes = checkpointed(connected_components(links))
    # A bucket of two is done; in a larger one, only its smallest text has met all others.
    placed = members.where("n > 2").join(classes, F.col("id") == F.col("node"), "left").select("bucket", "id", "n", F.coalesce("component", "id").alias("component"))
    sizes = checkpointed(bags.select("id", (F.octet_length("names") + F.octet_length("weights")).cast("long").alias("bytes")))
    chunks = F.greatest(F.ceil(F.first("n") / CHUNK), F.ceil(F.sum("bytes") / CHUNK_BYTES))
    spread = placed.join(sizes, "id").groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), chunks.alias("chunks"))
    split = checkpointed(spread.where("low < high").select("bucket", "chunks"))
    rest = checkpointed(placed.join(split, "bucket").select("bucket", "id", "component", "chunks", F.pmod(F.xxhash64("id"), F.col("chunks")).alias("chunk")))
    held = checkpointed(bags.join(signed.select("id", "buckets"), "id"))
    blocks = publish(rest.join(held, "id").groupBy("bucket", "chunk", "chunks").agg(F.collect_list(F.struct("id", "component", "buckets", "names", "weights")).alias("texts")), "near_duplicates", "blocks")
    left = blocks.select("bucket", F.col("chunk").alias("own"), F.explode(F.expr("sequence(chunk, chunks - 1)")).alias("chunk"), F.col("texts").alias("texts_a"))
    both = left.join(blocks.select("bucket", "chunk", F.col("texts").alias("texts_b")), ["bucket", "chunk"])
    more = checkpointed(both.select("bucket", "texts_a", "texts_b").mapInPandas(lambda f: _between(f, threshold), "a long, b long"))
    classes = checkpointed(connected_components(classes.union(more)))

    found = membership.join(classes, F.col("first") == F.col("node"), "left")
    return found.select(F.col("id").alias(id_col), F.coalesce("component", "first").alias("class_id")).withColumn("kept", F.col(id_col) == F.col("class_id"))
