"""Ranked lexical search: the best documents for every item, by a dual-tree search.

Items and documents are rows of term weights whose product is the score.  Both
are arranged in hierarchies that halve them by similarity.  A node holds the
largest weight of each term below it, so the product of two nodes bounds every
score between them.  If it is below the weakest score in the list of any item
under the item node, no pair below the two nodes can count, and all of them are
passed over at once.  What is left is scored exactly.

Weights are whole numbers small enough for products in double precision to be
exact, so no document is lost to rounding.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import floor, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repopulse.sources.workspace import publish

#: Distinct terms of the items that are searched together, and cells of a table of documents by terms.
BLOCK_TERMS, CELLS = 8_000, 4_000_000
#: Rows below a lowest node.
LEAF = 16
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII; only A to Z are lower-cased."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def by_similarity(rows: np.ndarray) -> np.ndarray:
    """An order of 2**k * LEAF rows in which every half, quarter and so on holds similar ones."""
    order = np.arange(len(rows))
    width = len(rows)
    while width > LEAF:
        for start in range(0, len(rows), width):
            part = order[start : start + width]
            towards = rows[part] @ rows[part[0]]
            other = rows[part[towards.argmin()]]
            order[start : start + width] = part[np.argsort(rows[part] @ other - towards, kind="stable")]
        width //= 2
    return order


class Hierarchy:
    """Rows of weights in an order of similarity, with the largest weights of every node.

    ``order[k]`` is the given row at place ``k``, or -1 for the empty rows that
    fill it up.  ``levels`` runs from the root to the lowest nodes.
    """

    def __init__(self, rows: np.ndarray):
        size = LEAF
        while size < len(rows):
            size *= 2
        filled = np.zeros((size, rows.shape[1]))
        filled[: len(rows)] = rows
        order = by_similarity(filled)
        self.rows = filled[order]
        self.order = np.where(order < len(rows), order, -1)
        self.levels = [self.rows.reshape(-1, LEAF, rows.shape[1]).max(1)]
        while len(self.levels[0]) > 1:
            self.levels.insert(0, np.maximum(self.levels[0][::2], self.levels[0][1::2]))


@dataclass
class Best:
    """The best scores of every item so far with their documents; places without one have score 0."""

    scores: np.ndarray
    ids: np.ndarray

    @classmethod
    def none(cls, items: Hierarchy, most: int) -> Best:
        return cls(np.zeros((len(items.order), most)), np.full((len(items.order), most), np.iinfo(np.int64).max))

    def weakest(self, items: Hierarchy) -> np.ndarray:
        """The score that a document needs to enter each item's list."""
        return np.where(items.order < 0, np.inf, np.maximum(self.scores[:, -1], 1))

    def add(self, at: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offers documents, one column each, to the items ``at``."""
        scores = np.concatenate([self.scores[at], scores], 1)
        ids = np.concatenate([self.ids[at], np.broadcast_to(ids, (len(at), len(ids)))], 1)
        first = np.lexsort((ids, -scores))[:, : self.scores.shape[1]]
        self.scores[at], self.ids[at] = np.take_along_axis(scores, first, 1), np.take_along_axis(ids, first, 1)


def search(items: Hierarchy, docs: Hierarchy, ids: np.ndarray, best: Best) -> int:
    """Offers every document that can count to the items' lists; returns the number of pairs that were scored."""
    alive = np.ones((1, 1), bool)
    for level in range(max(len(items.levels), len(docs.levels))):
        if level:
            for axis, tree in enumerate((docs, items)):
                alive = alive.repeat(2, axis) if level < len(tree.levels) else alive
        upper = [tree.levels[min(level, len(tree.levels) - 1)] for tree in (docs, items)]
        needed = best.weakest(items).reshape(len(upper[1]), -1).min(1)
        rows, columns = np.flatnonzero(alive.any(1)), np.flatnonzero(alive.any(0))
        bounds = np.zeros(alive.shape)
        bounds[np.ix_(rows, columns)] = upper[0][rows] @ upper[1][columns].T
        alive &= bounds >= needed
    scored = 0
    for leaf in np.argsort(-bounds.max(1), kind="stable"):  # the most promising first, so that the lists soon keep others out
        nodes = np.flatnonzero(alive[leaf])
        at = (nodes[:, None] * LEAF + np.arange(LEAF)).ravel()
        at = at[bounds[leaf].repeat(LEAF)[at] >= best.weakest(items)[at]]
        own = slice(leaf * LEAF, leaf * LEAF + LEAF)
        if len(at):
            scores = items.rows[at] @ docs.rows[own].T
            scored += scores.size
            scores[:, docs.order[own] < 0] = 0
            best.add(at, scores, ids[docs.order[own]])
    return scored


def _counted(frames: Iterator[pd.DataFrame], vocabulary: dict[bytes, int]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for name, text in zip(frame["id"], frame["text"]):
            words = terms(text)
            found = sorted((vocabulary[w], n) for w, n in Counter(words).items() if w in vocabulary)
            rows.append((name, len(words), *(np.array([f[k] for f in found], np.int32).tobytes() for k in (0, 1))))
        yield pd.DataFrame(rows, columns=["id", "length", "terms", "counts"])


def _holding(frames: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """How many documents of a task hold each term."""
    docs = np.zeros(size, np.int64)
    for frame in frames:
        docs += np.bincount(np.frombuffer(b"".join(frame["terms"]), np.int32), minlength=size)
    yield pd.DataFrame({"term": np.flatnonzero(docs), "docs": docs[docs > 0]})


def _searched(frames: Iterator[pd.DataFrame], item_rows: np.ndarray, total: int, all_terms: int, most: int) -> Iterator[pd.DataFrame]:
    items, width = Hierarchy(item_rows), item_rows.shape[1]
    best, batch = Best.none(items, most), LEAF
    while 2 * batch * width <= CELLS and batch < 10_000:
        batch *= 2
    for frame in frames:
        for start in range(0, len(frame), batch):
            part = frame.iloc[start : start + batch]
            at = [np.frombuffer(x, np.int32) for x in part["terms"]]
            counts = np.frombuffer(b"".join(part["counts"]), np.int32).astype(np.int64)
            owner = np.repeat(np.arange(len(part)), [len(x) for x in at])
            share = 25 + 75 * part["length"].to_numpy() * total // all_terms
            weights = np.zeros((len(part), width))
            weights[owner, np.concatenate(at)] = 1_000_000_000 * counts // (1000 * counts + 8 * share[owner])
            search(items, Hierarchy(weights), part["id"].to_numpy(), best)
    item, place = np.nonzero((best.scores > 0) & (items.order >= 0)[:, None])
    yield pd.DataFrame({"item": items.order[item], "id": best.ids[item, place], "score": best.scores[item, place].astype(np.int64)})


def _searched_block(texts: DataFrame, rows: list[tuple[object, list[bytes]]], item_type: str, most: int) -> DataFrame:
    context = texts.sparkSession.sparkContext
    vocabulary = {t: k for k, t in enumerate(sorted({t for _, words in rows for t in words}))}
    sent = context.broadcast(vocabulary)
    counted = publish(texts.mapInPandas(lambda f: _counted(f, sent.value), "id long, length long, terms binary, counts binary"), "ranked_search", "counts")
    counted = counted.where("length > 0")
    total, all_terms = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = counted.select("terms").mapInPandas(lambda f: _holding(f, len(vocabulary)), "term int, docs long").groupBy("term").agg(F.sum("docs")).collect()
    rarity = np.zeros(len(vocabulary))
    for term, docs in holding:
        rarity[term] = floor(1000 * log((2 * total + 2) / (2 * docs + 1)))
    weights = np.zeros((len(rows), max(1, len(vocabulary))))
    for k, (_, words) in enumerate(rows):
        np.add.at(weights[k], np.array([vocabulary[w] for w in words], int), 1)
    weights[:, : len(rarity)] *= rarity
    items = context.broadcast(weights)
    found = counted.mapInPandas(lambda f: _searched(f, items.value, total, all_terms, most), "item int, id long, score long")
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
    names = texts.sparkSession.createDataFrame([(k, name) for k, (name, _) in enumerate(rows)], f"item int, item_id {item_type}")
    return found.withColumn("rank", place).where(F.col("rank") <= most).join(names, "item").select("item_id", "rank", "id", "score")


def search_documents(docs: DataFrame, items: DataFrame, most: int = 10, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``most`` best documents for the text of every item.

    A document scores the sum, over the item's terms with repeats, of a term's
    rarity among all documents times its saturated frequency in the document,
    in whole numbers.  Returns ``item_id_col``, ``rank`` (from 1), ``id_col``
    and ``score`` for scores above 0; equal scores rank by id.  Document ids are
    longs.  A text that is NULL or has no term finds nothing and is not found;
    rows that repeat are each ranked; other columns are ignored.

    Items are read in blocks of BLOCK_TERMS different terms or of one item, and
    the documents once for each block.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    item_type, blocks = items.schema[item_id_col].dataType.simpleString(), [[]]
    held: set[bytes] = set()
    for name, text in items.select(item_id_col, item_text_col).toLocalIterator():
        words = terms(text)
        if blocks[-1] and len(held.union(words)) > BLOCK_TERMS:
            blocks, held = [*blocks, []], set()
        blocks[-1].append((name, words))
        held.update(words)
    found = reduce(DataFrame.union, (_searched_block(texts, rows, item_type, most) for rows in blocks))
    return found.select(F.col("item_id").alias(item_id_col), "rank", F.col("id").alias(id_col), "score")
