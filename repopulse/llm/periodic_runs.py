"""Periodic runs of words: stretches that repeat the same few words over and over.

A run is a stretch of words with a smallest period q (words q apart are equal)
that is long enough and that no neighbouring word extends.  All runs of a text
are found by the runs theorem (Bannai et al., 2017): every run begins a period
with a Lyndon word, the smallest of its rotations, so it is enough to try the
longest Lyndon word at every position, for the order of words and its reverse,
and to extend it both ways.

The extensions are longest common extensions.  Ukkonen's algorithm builds the
suffix trees of the stretch and of its reversal; a tour of a tree meets the
leaves in order, and the shallowest node between two leaves tells how many
words their suffixes share, in constant time.

Most texts repeat little.  In a run that counts, some words in a row occur
again one period later, so only stretches covered by such repeats get a tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN_SCHEMA = "array<struct<start: long, length: long, period: long>>"
_BASE = np.uint64(0x9E3779B97F4A7C15)


def suffix_tree(symbols: list[int]) -> tuple[list[dict[int, int]], list[int]]:
    """Ukkonen's suffix tree of symbols whose last one occurs nowhere else.

    Returns the children of every inner node, by their first symbol, and the
    nodes' depths in symbols.  Node 0 is the root; the leaf of the suffix from
    ``i`` on is ``~i``.
    """
    children: list[dict[int, int]] = [{}]
    depth, begin, link = [0], [0], [0]
    node = start = 0  # suffixes before start have a leaf; the one from start on ends below node
    for at, symbol in enumerate(symbols):
        unlinked = 0
        while start <= at:
            reach, below, above = at - start, 0, depth[node]
            while above < reach:
                below = children[node][symbols[start + above]]
                if below < 0 or depth[below] > reach:
                    break
                node, above = below, depth[below]
            if above == reach:
                if unlinked:
                    link[unlinked], unlinked = node, 0
                if symbol in children[node]:
                    break
                children[node][symbol] = ~start
            else:
                other = symbols[(~below if below < 0 else begin[below]) + reach]
                if other == symbol:
                    break
                inner = len(depth)
                children[node][symbols[start + above]] = inner
                children.append({other: below, symbol: ~start})
                depth.append(reach)
                begin.append(start)
                link.append(0)
                if unlinked:
                    link[unlinked] = inner
                unlinked = inner
            start += 1
            node = link[node]
    return children, depth


class Extensions:
    """Answers how many symbols two suffixes have in common, for many pairs at once."""

    def __init__(self, symbols: list[int]):
        children, depth = suffix_tree(symbols)
        leaves, shared, tour = [], [], [(0, 0)]
        while tour:  # visits leaves in the order of their suffixes
            node, common = tour.pop()
            if node < 0:
                leaves.append(~node)
                shared.append(common)
                continue
            below, own = children[node], depth[node]
            first, *others = sorted(below)
            tour += [(below[s], own) for s in reversed(others)]
            tour.append((below[first], common))
        self.rank = np.empty(len(symbols), np.int64)
        self.rank[leaves] = np.arange(len(symbols))
        # Minima over 1, 2, 4, ... neighbours of the depths between leaves.
        self.minima = [np.array(shared, np.int32)]
        while (width := 1 << len(self.minima)) <= len(symbols):
            last = self.minima[-1]
            self.minima.append(np.minimum(last[: len(last) - width // 2], last[width // 2 :]))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For all pairs of different suffixes, the length of their common beginning."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((high - low).astype(float))[1] - 1
        found = np.empty(len(a), np.int64)
        for k in np.unique(level):
            of = level == k
            found[of] = np.minimum(self.minima[k][low[of]], self.minima[k][high[of] - (1 << k)])
        return found


def next_smaller(values: list[int]) -> list[int]:
    """For each position the next one with a smaller value, or the end."""
    found, waiting = [len(values)] * len(values), []
    for at, value in enumerate(values):
        while waiting and values[waiting[-1]] > value:
            found[waiting.pop()] = at
        waiting.append(at)
    return found


def all_runs(words: list[int], least_words: int, least_periods: int) -> np.ndarray:
    """Start, length and period of every run of positive numbers, by start, then period."""
    size = len(words)
    onward, back = Extensions([*words, 0]), Extensions([*words[::-1], 0])
    # The longest Lyndon word at a position ends before the next smaller suffix.
    ends = np.array([next_smaller(order.tolist())[:-1] for order in (onward.rank, -onward.rank)])
    begin, period = np.tile(np.arange(size), 2), (ends - np.arange(size)).ravel()
    fits = (period * least_periods <= size) & (begin + period < size)
    begin, period = begin[fits], period[fits]
    end = begin + period + onward.common(begin, begin + period)
    start = begin - back.common(size - begin, size - begin - period)
    runs = np.stack([start, end - start, period], 1)[end - start >= np.maximum(least_words, least_periods * period)]
    return np.unique(runs, axis=0)


def repeating_stretches(words: np.ndarray, least_words: int, least_periods: int) -> Iterator[tuple[int, int]]:
    """Bounds of stretches that together hold every run whole.

    A run of length n and period q repeats n - q words in a row, at least
    ``size`` of them, at a distance of q.  Stretches covered by such repeats
    are narrowed as long as repeats reach further than a period can.
    """
    size = least_words - least_words // least_periods
    if len(words) < least_words:
        return
    powers = np.cumprod(np.full(len(words), _BASE))
    sums = np.append(np.uint64(0), np.cumsum(words * powers))
    names = (sums[size:] - sums[:-size]) * powers[::-1][: len(words) - size + 1]
    order = np.argsort(names, kind="stable")
    again = names[order[1:]] == names[order[:-1]]
    first, second = order[:-1][again], order[1:][again]
    while len(first):
        cover = np.zeros(len(words) + 1, np.int64)
        for at in (first, second):
            np.add.at(cover, at, 1)
            np.add.at(cover, at + size, -1)
        edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(cover) > 0, [0]]).astype(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        home = np.searchsorted(starts, first, "right") - 1
        near = (second - first) * least_periods <= ends[home] - starts[home]
        if near.all():
            yield from zip(starts.tolist(), ends.tolist())
            return
        first, second = first[near], second[near]


def runs_and_rest(text: str | None, least_words: int = 24, least_periods: int = 3) -> tuple[np.ndarray, str]:
    """The runs of a text, and its words without those that a run repeats, joined by one space."""
    words = (text or "").encode().split()
    found = []
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    for start, end in repeating_stretches(hashes, least_words, least_periods):
        numbers: dict[bytes, int] = {}
        runs = all_runs([numbers.setdefault(w, len(numbers) + 1) for w in words[start:end]], least_words, least_periods)
        found.append(runs + [start, 0, 0])
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    if len(runs):
        repeated = np.zeros(len(words) + 1, np.int64)
        np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
        np.add.at(repeated, runs[:, 0] + runs[:, 1], -1)
        words = [w for w, n in zip(words, np.cumsum(repeated).tolist()) if not n]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))], b" ".join(words).decode()


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 24, least_periods: int = 3) -> DataFrame:
    """Every document's periodic runs, and its text with one period left of each.

    Words are what ASCII white space separates, numbered from 0.  A run counts
    if it has ``least_words`` words and ``least_periods`` periods, two at
    least.  Returns ``id_col``; ``runs``, structs of ``start``, ``length`` and
    ``period`` in words, by start, then period; and ``collapsed``, the words
    that no run repeats, joined by one space.  A NULL or empty text has no runs
    and an empty ``collapsed``.  Ids may repeat or be NULL; other columns are
    ignored.
    """
    if least_periods < 2 or least_words < least_periods:
        raise ValueError("a run has at least two periods, of a word each")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def collapsed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [runs_and_rest(t, least_words, least_periods) for t in frame["text"]]
            runs = [[{"start": s, "length": n, "period": q} for s, n, q in r.tolist()] for r, _ in found]
            yield pd.DataFrame({"id": frame["id"], "runs": runs, "collapsed": [rest for _, rest in found]})

    return texts.mapInPandas(collapsed, f"id {texts.schema['id'].dataType.simpleString()}, runs {RUN_SCHEMA}, collapsed string").withColumnRenamed("id", id_col)
