"""Benchmark decontamination: find training documents that contain test items.

The test items form a small inverted index; every passage of every training
document is a query against it.  Scores are BM25, divided by what the item
scores against itself, so that a score is the share of an item that a passage
holds and one threshold suits short and long items.  The search is block-max
WAND (Ding and Suel, 2011): the largest score of each term in a block of items
tells which blocks, and which items before the next pivot in a block, cannot
reach the threshold, and these are passed over unscored.  Every item at or above the threshold is retrieved.  A
hit counts if the document really holds the item's question and its answer,
word for word in runs of five words.

Training documents are neither shuffled nor joined: the index is broadcast.
Its size is bounded by ``INDEX_WORDS``; a larger set of items is indexed and
searched in several parts, each item in one of them.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from math import ceil
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.llm.words import shingles, word_ids

#: Words of test items in one index, which bounds it to some 50 MB.
INDEX_WORDS = 100_000
#: Words of a passage, and of the step to the next one; an indexed piece of up to STEP words lies whole in some passage.
PASSAGE, STEP = 128, 64
#: Neighbouring entries that share a stored maximum for each term.
BLOCK = 8
#: BM25's saturation of repeated terms and normalisation of lengths.
K1, B = 1.2, 0.75


class ItemIndex:
    """Inverted index of test items with score bounds per term and block of items."""

    def __init__(self, items: list[tuple[int, str, str]]):
        self.items = [(item, word_ids(question), word_ids(answer)) for item, question, answer in items]
        self.entries: list[int] = []
        bags = []
        for k, (_, question, answer) in enumerate(self.items):
            words = np.concatenate([question, answer])
            for start in range(0, len(words), STEP):
                self.entries.append(k)
                bags.append(np.unique(words[start : start + STEP], return_counts=True))
        self.terms, holding = np.unique(np.concatenate([np.zeros(0, np.uint64), *(b[0] for b in bags)]), return_counts=True)
        rarity = np.log(1 + (len(bags) - holding + 0.5) / (holding + 0.5))
        lengths = [b[1].sum() for b in bags]
        usual = np.mean(lengths or [1])
        self.postings: list[tuple[list[int], list[float]]] = [([], []) for _ in self.terms]
        for entry, ((names, counts), length) in enumerate(zip(bags, lengths)):
            at = np.searchsorted(self.terms, names)
            scores = rarity[at] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * length / usual))
            for term, score in zip(at, scores / scores.sum()):
                self.postings[term][0].append(entry)
                self.postings[term][1].append(float(score))
        # For every term its blocks with their largest scores; the last term stands for words that no item has.
        blocks, most = [], []
        for entries, scores in self.postings:
            at, first = np.unique(np.array(entries) // BLOCK, return_index=True)
            blocks.append(at)
            most.append(np.maximum.reduceat(scores, first))
        self.block_starts = np.cumsum([0, *map(len, blocks), 0])
        self.blocks, self.block_most = (np.concatenate([np.zeros(0, kind), *parts]).astype(kind) for kind, parts in ((np.int64, blocks), (np.float64, most)))

    def search(self, terms: np.ndarray, threshold: float) -> dict[int, float]:
        """Every entry that the distinct ``terms`` give a score of at least ``threshold``, with its score."""
        found: dict[int, float] = {}
        sizes = self.block_starts[terms + 1] - self.block_starts[terms]
        held = np.repeat(self.block_starts[terms] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        blocks, maxima = self.blocks[held], self.block_most[held]
        for block in np.flatnonzero(np.bincount(blocks, maxima) >= threshold - 1e-6):
            end, cursors, here = (block + 1) * BLOCK, [], blocks == block
            for t, most in zip(np.repeat(terms, sizes)[here].tolist(), maxima[here].tolist()):
                entries, scores = self.postings[t]
                at = bisect_left(entries, block * BLOCK)
                cursors.append([entries[at], at, most, entries, scores])
            while cursors:
                # Entries before the pivot, where the maxima first add up to the threshold, cannot reach it.
                cursors.sort(key=itemgetter(0))
                reach = list(accumulate(c[2] for c in cursors))
                first = bisect_left(reach, threshold - 1e-6)
                if first == len(cursors):
                    break
                pivot, score = cursors[first][0], 0.0
                for c in cursors:
                    if c[0] > pivot:
                        break
                    c[1] = bisect_left(c[3], pivot, c[1])
                    if c[1] < len(c[3]) and c[3][c[1]] == pivot:
                        score += c[4][c[1]]
                        c[1] += 1
                    c[0] = c[3][c[1]] if c[1] < len(c[3]) else end
                if score >= threshold:
                    found[pivot] = score
                cursors = [c for c in cursors if c[0] < end]
        return found

    def hits(self, text: str | None, threshold: float) -> dict[int, float]:
        """The best score of every item that some passage of the text retrieves, by the item's position."""
        words = word_ids(text)
        if not len(words) or not len(self.terms):
            return {}
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        at[self.terms[at] != words] = len(self.terms)
        best: dict[int, float] = {}
        for start in range(0, max(1, len(words) - PASSAGE + STEP), STEP):
            for entry, score in self.search(np.unique(at[start : start + PASSAGE]), threshold).items():
                k = self.entries[entry]
                best[k] = max(best.get(k, 0.0), score)
        return best

    def overlap(self, k: int, text: str) -> tuple[float, float]:
        """Shares of the words of an item's question and answer that lie in runs which the text holds too."""
        _, question, answer = self.items[k]
        words, size = np.concatenate([question, answer]), min(5, len(question) + len(answer))
        held = np.isin(shingles(words, size), shingles(word_ids(text), size))
        covered = np.zeros(len(words), bool)
        for start in np.flatnonzero(held):
            covered[start : start + size] = True
        return tuple(float(part.mean()) if len(part) else 1.0 for part in (covered[: len(question)], covered[len(question) :]))


def question_and_answer(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Items given as one text, as ``item_id``, ``question`` and ``answer``: the last sentence is the answer."""
    last = r"(?s)^(.*[.!?]\s)?(.*\w.*)$"
    return items.select(F.col(id_col).alias("item_id"), *(F.regexp_extract(text_col, last, k).alias(name) for k, name in ((1, "question"), (2, "answer"))))


def contaminated(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.7, question_overlap: float = 0.8, answer_overlap: float = 0.5
) -> DataFrame:
    """Every pair of a document and a test item that it contains.

    ``items`` has ``item_id``, ``question`` and ``answer`` (see
    :func:`question_and_answer`).  Returns ``id_col``, ``item_id``, ``score``
    (the best passage's share of the item's BM25 weight), ``question_overlap``
    and ``answer_overlap``.  NULL and empty documents and items without a word
    match nothing; equal items each match.
    """
    items = items.select("item_id", F.coalesce("question", F.lit("")).alias("question"), F.coalesce("answer", F.lit("")).alias("answer"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, item_id {items.schema['item_id'].dataType.simpleString()}, score double, question_overlap double, answer_overlap double"
    size = items.select(F.sum(F.size(F.split(F.concat_ws(" ", "question", "answer"), r"\W+")))).first()[0] or 0
    parts = max(1, ceil(size / INDEX_WORDS))
    found = None
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "question"), F.lit(parts)) == part).collect()
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex([tuple(r) for r in rows]))

        def search(frames: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            for frame in frames:
                rows = []
                for name, text in zip(frame["id"], frame["text"]):
                    for k, score in index.value.hits(text, threshold).items():
                        question, answer = index.value.overlap(k, text)
                        if question >= question_overlap and answer >= answer_overlap:
                            rows.append((name, index.value.items[k][0], score, question, answer))
                yield pd.DataFrame(rows, columns=["id", "item_id", "score", "question_overlap", "answer_overlap"])

        hits = texts.mapInPandas(search, schema)
        found = hits if found is None else found.union(hits)
    return found.withColumnRenamed("id", id_col)
