"""Near-duplicate embeddings by an epsilon grid order join.

Vectors of unit length whose cosine is at least ``c`` lie within the distance
``sqrt(2 - 2c)`` (epsilon), and no projection moves them further apart.  The
vectors are projected on their leading principal dimensions, these are cut into
cells as wide as epsilon, and the vectors are sorted by their cells (Böhm et
al., 2001).  Intervals of that order form blocks.  Only blocks whose bounds
come within epsilon of each other are joined, by halving both and skipping
halves that are too far apart, down to small matrix products in double
precision.

A pair of blocks reports each vector's number of links and one link towards
the smallest vector it is connected to there, not the pairs, so that a large
group of copies stays cheap.  Equal vectors are joined as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.operators.graph import connected_components
from repopulse.sources.workspace import checkpointed, publish

#: Leading dimensions that are cut into cells, vectors in a block, and in an interval that is compared outright.
DIMENSIONS, BLOCK, LEAF = 8, 512, 64


def principal_directions(sample: list[list[float]]) -> np.ndarray:
    """Directions in which the sample varies most, as orthonormal columns.

    They only decide how much can be skipped: any orthonormal columns give the
    same result.
    """
    vectors = np.array(sample, float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.linalg.eigh(np.cov(vectors.T).reshape(vectors.shape[1], -1))[1][:, ::-1][:, :DIMENSIONS]


def gap(low_a: np.ndarray, high_a: np.ndarray, low_b: np.ndarray, high_b: np.ndarray) -> float:
    """The least squared distance between points of two boxes."""
    return float((np.maximum(0, np.maximum(low_a - high_b, low_b - high_a)) ** 2).sum())


def join_intervals(a: np.ndarray, b: np.ndarray, near_a: np.ndarray, near_b: np.ndarray, cosine: float, linked: np.ndarray) -> None:
    """Sets ``linked[i, j]`` for all vectors ``a[i]`` and ``b[j]`` with the cosine or more; ``near_a`` and ``near_b`` are their projections."""
    if gap(near_a.min(0), near_a.max(0), near_b.min(0), near_b.max(0)) > 2 - 2 * cosine + 1e-9:
        return
    if len(a) <= LEAF and len(b) <= LEAF:
        linked |= a @ b.T >= cosine
    elif len(a) >= len(b):
        half = len(a) // 2
        for part in (slice(0, half), slice(half, None)):
            join_intervals(a[part], b, near_a[part], near_b, cosine, linked[part])
    else:
        half = len(b) // 2
        for part in (slice(0, half), slice(half, None)):
            join_intervals(a, b[part], near_a, near_b[part], cosine, linked[:, part])


def smallest_connected(linked: np.ndarray, ids_a: np.ndarray, ids_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column, the smallest id that links in the matrix connect it to."""
    roots_a, roots_b, most = ids_a.copy(), ids_b.copy(), np.iinfo(np.int64).max
    while True:
        before = roots_a.sum() + roots_b.sum()
        roots_a = np.minimum(roots_a, np.where(linked, roots_b[None], most).min(1))
        roots_b = np.minimum(roots_b, np.where(linked, roots_a[:, None], most).min(0))
        if roots_a.sum() + roots_b.sum() == before:
            return roots_a, roots_b


def _prepared(frames: Iterator[pd.DataFrame], directions: np.ndarray, width: float) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for name, label, values in zip(frame["id"], frame["label"], frame["vector"]):
            vector = np.array(values, float)
            vector /= np.abs(vector).max()  # so that the norm of very large or small values is finite
            vector /= np.linalg.norm(vector)
            near = vector @ directions if len(vector) == len(directions) else vector[:DIMENSIONS]
            rows.append((name, f"{len(vector)} {label}", md5(vector.tobytes()).digest(), np.floor(near / width).astype(int), near, vector.tobytes()))
        yield pd.DataFrame(rows, columns=["id", "family", "same", "cells", "near", "vector"])


def _blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cuts a sorted partition into blocks of one family."""
    number = TaskContext.get().partitionId() << 32
    for frame in frames:
        for _, family in frame.groupby("family", sort=False):
            for start in range(0, len(family), BLOCK):
                rows, number = family.iloc[start : start + BLOCK], number + 1
                near = np.stack(rows["near"])
                yield pd.DataFrame({
                    "block": [number], "family": [rows["family"].iloc[0]], "low": [near.min(0)], "high": [near.max(0)],
                    "ids": [rows["id"].to_numpy()], "copies": [rows["copies"].to_numpy()], "near": [near.tobytes()], "vectors": [b"".join(rows["vector"])],
                })


def _linked(frames: Iterator[pd.DataFrame], cosine: float) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for row in frame.itertuples(index=False):
            (ids_a, a, near_a), (ids_b, b, near_b) = ((np.array(i), np.frombuffer(v).reshape(len(i), -1), np.frombuffer(n).reshape(len(i), -1)) for i, v, n in ((row.ids_a, row.vectors_a, row.near_a), (row.ids_b, row.vectors_b, row.near_b)))
            linked = np.zeros((len(a), len(b)), bool)
            join_intervals(a, b, near_a, near_b, cosine, linked)
            if row.block_a == row.block_b:
                np.fill_diagonal(linked, False)
            roots_a, roots_b = smallest_connected(linked, ids_a, ids_b)
            sides = [(ids_a, linked @ np.array(row.copies_b, np.int64), roots_a)]
            if row.block_a != row.block_b:
                sides.append((ids_b, np.array(row.copies_a, np.int64) @ linked, roots_b))
            found = pd.concat(pd.DataFrame({"id": i, "links": n, "root": r}) for i, n, r in sides)
            yield found[found["links"] > 0]


def near_vectors(vectors: DataFrame, cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Links between vectors of one label whose cosine is at least ``cosine``, and the groups that the links connect.

    Returns one row per vector: ``id_col``; ``n_links``, the number of other
    vectors linked to it; ``component_id``, the smallest id that links reach
    from it; and ``kept``, whether that is its own.  Ids are unique longs.  A
    vector links with nothing if it or its label is NULL, if it is zero or
    empty, or if it holds a NULL or a value that is not finite; vectors of
    different lengths do not link.
    """
    width = (2 - 2 * cosine) ** 0.5
    named = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = named.where(F.col("label").isNotNull() & F.col("vector").isNotNull() & F.coalesce(sound, F.lit(False)))
    # The directions may rest on a few vectors: they change the time, not the result.
    sample = [r[0] for r in usable.orderBy(F.xxhash64("id"), "id").limit(2000).select("vector").collect()]
    sample = [v for v in sample if len(v) == len(sample[0])]
    directions = principal_directions(sample) if len(sample) > 1 else np.eye(1)

    schema = "id long, family string, same binary, cells array<int>, near array<double>, vector binary"
    ready = publish(usable.mapInPandas(lambda f: _prepared(f, directions, width), schema), "near_vectors", "vectors")
    same = checkpointed(ready.groupBy("family", "same").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")))
    member = checkpointed(ready.select("id", "family", "same").join(same, ["family", "same"]).select("id", "first", "copies"))
    firsts = ready.join(member.where("id = first").select("id", "copies"), "id")
    order = ["family", "cells", "id"]
    blocks = publish(
        firsts.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(_blocks, "block long, family string, low array<double>, high array<double>, ids array<long>, copies array<long>, near binary, vectors binary"),
        "near_vectors", "blocks",
    )

    # Blocks that come near each other meet in a cell of the first dimension, or in the next one.
    bounds = blocks.select("block", "family", "low", "high")
    first, last = (F.floor(F.col(c)[0] / width) for c in ("low", "high"))
    left = bounds.select("family", F.explode(F.sequence(first, last)).alias("cell"), F.col("block").alias("block_a"), F.col("low").alias("low_a"), F.col("high").alias("high_a"))
    right = bounds.select("family", F.explode(F.sequence(first - 1, last + 1)).alias("cell"), F.col("block").alias("block_b"), F.col("low").alias("low_b"), F.col("high").alias("high_b"))
    apart = F.aggregate(
        F.zip_with(F.zip_with("low_a", "high_b", lambda x, y: x - y), F.zip_with("low_b", "high_a", lambda x, y: x - y), lambda x, y: F.greatest(x, y, F.lit(0.0))),
        F.lit(0.0), lambda total, x: total + x * x,
    )
    pairs = checkpointed(left.join(right, ["family", "cell"]).where((F.col("block_a") <= F.col("block_b")) & (apart <= width**2 + 1e-9)).select("block_a", "block_b").distinct())
    sides = [blocks.select(F.col("block").alias(f"block_{x}"), *(F.col(c).alias(f"{c}_{x}") for c in ("ids", "copies", "near", "vectors"))) for x in "ab"]
    links = publish(pairs.join(sides[0], "block_a").join(sides[1], "block_b").mapInPandas(lambda f: _linked(f, cosine), "id long, links long, root long"), "near_vectors", "links")

    groups = connected_components(links.select("id", "root"))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    firsts = checkpointed(counts.join(groups, F.col("id") == F.col("node"), "left").select(F.col("id").alias("first"), "links", F.coalesce("component", "id").alias("component")))
    found = named.select("id").join(member, "id", "left").join(firsts, "first", "left")
    component = F.coalesce("component", "first", "id")
    return found.select(F.col("id").alias(id_col), (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept"))
