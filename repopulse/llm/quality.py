"""Document quality by a factorisation machine.

The features of a document are its hashed words, statistics of its structure
(length, letter case, symbols, repeated words and lines) and numeric metadata
columns.  A factorisation machine (Rendle, 2010) gives every feature a weight
and a short vector; the product of two vectors weighs the pair.  All pairs
together cost no more than the features themselves, because the sum of the
products of all pairs is half of (the square of the sum less the sum of the
squares).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.llm.words import in_groups, mixed, word_ids

#: Slots for hashed words.
WORD_SLOTS = 2**14
#: Ranges of values that each statistic is divided into; a further one is for missing values.
BINS = 8
_CLASSES = "upper lower digit space other".split()
_CLASS_OF = np.array([0 if c.isupper() else 1 if c.isalpha() else 2 if c.isdigit() else 3 if c.isspace() else 4 for c in map(chr, range(0x10000))], np.uint8)


def structure(text: str, words: np.ndarray) -> list[float]:
    """Statistics of a text's structure."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    upper, lower, digit, _, other = np.bincount(_CLASS_OF[np.minimum(codes, 0xFFFF)], minlength=len(_CLASSES)) / max(1, len(codes))
    lines = [x for x in text.split("\n") if x.strip()]
    each = max(1, len(words))
    return [np.log1p(len(codes)), upper / max(upper + lower, 1e-9), digit, other, len(codes) / each, len(np.unique(words)) / each, len(set(lines)) / max(1, len(lines)), len(lines) / each]


def _features(frames: Iterator[pd.DataFrame], metadata: int) -> Iterator[pd.DataFrame]:
    """Hashed words and statistics of every document; ``id`` and ``label`` pass through."""
    for frame in frames:
        rows = []
        for row in frame.itertuples(index=False):
            words = word_ids(row.text)
            slots = np.unique(mixed(words) % np.uint64(WORD_SLOTS)).astype(np.int32)
            extra = [np.nan if row[-k] is None else float(row[-k]) for k in range(metadata, 0, -1)]
            rows.append((slots, np.array(structure(row.text or "", words) + extra)))
        yield frame[[c for c in ("id", "label") if c in frame]].assign(slots=[r[0] for r in rows], stats=[r[1] for r in rows])


@dataclass
class FactorisationMachine:
    """A trained model: ``edges`` divide the statistics, ``weights`` and ``vectors`` have a row per feature."""

    edges: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    metadata: tuple[str, ...] = ()

    def inputs(self, slots: list[np.ndarray], stats: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Features of all documents in a row, their values, and where each document starts."""
        bins = (stats[:, :, None] > self.edges[None]).sum(2)
        bins[np.isnan(stats)] = BINS
        bins += WORD_SLOTS + np.arange(stats.shape[1]) * (BINS + 1)
        names = np.concatenate([part for pair in zip(bins, slots) for part in pair]).astype(np.int64)
        sizes = np.array([len(s) for s in slots])
        values = np.concatenate([np.concatenate([np.ones(stats.shape[1]), np.full(n, max(n, 1) ** -0.5)]) for n in sizes])
        return names, values.astype(np.float32), np.concatenate([[0], np.cumsum(sizes + stats.shape[1])[:-1]]).astype(np.int64)

    def margins(self, names: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The log-odds of label 1, and each document's sum of vectors."""
        scaled = self.vectors[names] * values[:, None]
        sums = np.add.reduceat(scaled, starts)
        pairs = 0.5 * (sums**2 - np.add.reduceat(scaled**2, starts)).sum(1)
        return self.bias + np.add.reduceat(self.weights[names] * values, starts) + pairs, sums

    def scores(self, slots: list[np.ndarray], stats: np.ndarray) -> np.ndarray:
        """The probability of label 1."""
        return 1 / (1 + np.exp(-self.margins(*self.inputs(slots, stats))[0].astype(float)))


def _train(slots: list[np.ndarray], stats: np.ndarray, labels: np.ndarray, metadata: tuple[str, ...], rank: int = 6, passes: int = 12, rate: float = 0.1, decay: float = 1e-4) -> FactorisationMachine:
    """Fits the model by AdaGrad on the logistic loss, in small batches."""
    rng, size = np.random.default_rng(7), WORD_SLOTS + stats.shape[1] * (BINS + 1)
    edges = np.nan_to_num(np.nanquantile(np.vstack([stats, np.zeros(stats.shape[1])]), np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T)
    model = FactorisationMachine(edges, 0.0, np.zeros(size, np.float32), rng.normal(0, 0.05, (size, rank)).astype(np.float32), metadata)
    seen_w, seen_v = np.full(size, 1e-3, np.float32), np.full((size, rank), 1e-3, np.float32)
    for _ in range(passes):
        order = rng.permutation(len(labels))
        for start in range(0, len(order), 128):
            batch = order[start : start + 128]
            names, values, starts = model.inputs([slots[k] for k in batch], stats[batch])
            margins, sums = model.margins(names, values, starts)
            error = 1 / (1 + np.exp(-margins)) - labels[batch]
            lengths = np.diff(np.append(starts, len(names)))
            pull = (np.repeat(error, lengths) * values / len(batch)).astype(np.float32)
            used, at = np.unique(names, return_inverse=True)
            by_vector = pull[:, None] * (np.repeat(sums, lengths, 0) - model.vectors[names] * values[:, None])
            slope_w = np.bincount(at, pull, len(used)) + decay * model.weights[used]
            slope_v = np.stack([np.bincount(at, by_vector[:, f], len(used)) for f in range(rank)], 1) + decay * model.vectors[used]
            seen_w[used] += slope_w**2
            seen_v[used] += slope_v**2
            model.weights[used] -= rate * slope_w / np.sqrt(seen_w[used])
            model.vectors[used] -= rate * slope_v / np.sqrt(seen_v[used])
            model.bias -= rate * float(error.mean())
    return model


def _inputs(docs: DataFrame, id_col: str, text_col: str, metadata: tuple[str, ...]) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *(F.col(c).cast("double").alias(f"_m{k}") for k, c in enumerate(metadata)))


def fit_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", metadata: tuple[str, ...] = (), max_rows: int = 8000
) -> FactorisationMachine:
    """Learn to predict ``label_col`` (0 or 1) of ``labels`` from the documents with the same id.

    At most ``max_rows`` labelled documents are used, chosen by a hash of
    their id, whatever the size of the table; only their features reach the
    driver.  Rows without a label are ignored.  Without any labelled document
    every score is 0.5.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
    known = known.orderBy(F.xxhash64("id"), "id").limit(max_rows)
    rows = _inputs(docs, id_col, text_col, metadata).join(known, "id")
    rows = rows.select("id", "label", "text", *(f"_m{k}" for k in range(len(metadata))))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInPandas(lambda f: _features(f, len(metadata)), f"id {kind}, label double, slots array<int>, stats array<double>").toPandas().sort_values("id")
    if found.empty:
        width = len(structure("", word_ids(""))) + len(metadata)
        size = WORD_SLOTS + width * (BINS + 1)
        return FactorisationMachine(np.zeros((width, BINS - 1)), 0.0, np.zeros(size, np.float32), np.zeros((size, 1), np.float32), metadata)
    return _train(list(found["slots"]), np.stack(found["stats"]), found["label"].to_numpy(), metadata)


def quality_of(docs: DataFrame, model: FactorisationMachine, text_col: str = "text") -> Column:
    """The score (0 to 1, higher: label 1 likelier) of every row of ``docs``.

    A NULL text counts as an empty one; missing metadata is a value of its own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series, *metadata: pd.Series) -> pd.Series:
        frame = pd.DataFrame({"text": texts} | {f"m{k}": m for k, m in enumerate(metadata)})
        rows, scores = next(_features(iter([frame]), len(metadata))), []
        for part in in_groups(map(len, rows["slots"]), 200_000):
            scores.append(shared.value.scores(list(rows["slots"].iloc[part]), np.stack(rows["stats"].iloc[part])))
        return pd.Series(np.concatenate([np.zeros(0), *scores]))

    return score(docs[text_col], *(docs[c].cast("double") for c in model.metadata))


def score_quality(docs: DataFrame, model: FactorisationMachine, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` of every document (see :func:`quality_of`)."""
    return docs.select(id_col, quality_of(docs, model, text_col).alias("score"))
