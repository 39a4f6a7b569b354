"""Language identification by a string kernel.

Two texts are as similar as the runs of one to three letters that both hold:
the blended-spectrum kernel over presence, divided by the geometric mean of
the two numbers of runs.  A few texts of each language serve as landmarks.
The Nyström method turns a text's similarities to them into coordinates, and
one ridge regression per language, one versus the rest, works on these.
Scoring a batch of texts takes two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.words import mixed
from repopulse.sources.workspace import publish

#: Longest run of letters, and the number of slots that runs are hashed to.
LONGEST, SLOTS = 3, 2**18
UNKNOWN = "und"
_LETTER = np.array([chr(c).isalpha() for c in range(0x110000)])


def letter_runs(text: str | None) -> np.ndarray:
    """Slots of the distinct runs of up to LONGEST letters; a gap between words counts as a letter.  Empty without a letter."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _LETTER[codes]
    if not letters.any():
        return np.zeros(0, np.int32)
    codes, runs = np.where(letters, codes, 0).astype(np.uint64), np.zeros(len(codes), np.uint64)
    present = np.zeros(SLOTS, bool)
    for size in range(LONGEST):
        runs = runs[: len(codes) - size] << np.uint64(21) | codes[size:]
        present[(mixed(runs + np.uint64(size * 0x3C6EF372FE94F82A)) >> np.uint64(46)).astype(np.int64)] = True
    return np.flatnonzero(present).astype(np.int32)


@dataclass
class LanguageModel:
    """``column`` finds a slot's row in ``landmarks``; ``basis`` and ``ridge`` map similarities to languages."""

    languages: list[str]
    column: np.ndarray
    landmarks: np.ndarray
    basis: np.ndarray
    ridge: np.ndarray

    def coordinates(self, texts: list[np.ndarray]) -> np.ndarray:
        """Unit vectors whose products approximate the kernel between the texts."""
        held = np.zeros((len(texts), len(self.landmarks)), np.float32)
        for row, runs in zip(held, texts):
            row[self.column[runs]] = len(runs) ** -0.5 if len(runs) else 0
        held[:, -1] = 0  # stands for all runs that no landmark has
        found = held @ self.landmarks @ self.basis
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)

    def scores(self, texts: list[np.ndarray]) -> np.ndarray:
        """A score from 0 to 1 for every text and language."""
        return np.clip(self.coordinates(texts) @ self.ridge, 0, 1)


def _runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        yield pd.DataFrame({"id": frame["id"], "lang": frame["lang"], "runs": [letter_runs(t) for t in frame["text"]]})


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_language: int = 300, landmarks: int = 24, penalty: float = 0.1) -> LanguageModel:
    """Learn the languages named in ``lang_col`` from documents that name one.

    About ``per_language`` documents of each language are used, chosen by a
    hash of their id; ``landmarks`` of these, at most, are the language's
    landmarks.  Documents without a letter teach nothing.
    """
    named = docs.select(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang")).where("lang IS NOT NULL")
    sizes = publish(named.groupBy("lang").agg(F.count(F.lit(1)).alias("n")), "languages", "sizes")
    chosen = named.join(sizes, "lang").where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) * F.col("n") < per_language * 1_000_000)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(publish(chosen.select("id", "lang"), "languages", "chosen"), "id")
    rows = texts.mapInPandas(_runs, f"id {named.schema['id'].dataType.simpleString()}, lang string, runs array<int>").toPandas().sort_values("id")
    rows = rows[rows["runs"].map(len) > 0]
    languages = sorted(set(rows["lang"]))
    marks = list(rows.groupby("lang").head(landmarks)["runs"])
    names = np.unique(np.concatenate([np.zeros(0, np.int32), *marks]))
    column = np.full(SLOTS, len(names), np.int32)
    column[names] = np.arange(len(names))
    matrix = np.zeros((len(names) + 1, len(marks)), np.float32)
    for k, runs in enumerate(marks):
        matrix[column[runs], k] = len(runs) ** -0.5
    size, directions = np.linalg.eigh((matrix.T @ matrix).astype(float))
    basis = (directions / np.sqrt(np.maximum(size, 1e-6))).astype(np.float32)
    model = LanguageModel(languages, column, matrix, basis, np.zeros((len(marks), len(languages)), np.float32))
    if languages:
        at = model.coordinates(list(rows["runs"])).astype(float)
        targets = rows["lang"].to_numpy()[:, None] == np.array(languages)
        model.ridge = np.linalg.solve(at.T @ at + penalty * np.eye(len(marks)), at.T @ targets).astype(np.float32)
    return model


def language_of(text: Column, model: LanguageModel) -> Column:
    """``lang_pred`` and ``score`` (0 to 1) of a text, as a struct.

    A text that is NULL or has no letter, or any text if no language was
    learned, is ``und`` with score 0.  Equal scores go to the language that
    sorts first.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def identified(texts: pd.Series) -> pd.DataFrame:
        languages, names, best = shared.value.languages, [], []
        for start in range(0, len(texts), 128):
            runs = [letter_runs(t) for t in texts.iloc[start : start + 128]]
            scores = shared.value.scores(runs) if languages else np.zeros((len(runs), 1))
            known = [bool(languages) and len(r) > 0 for r in runs]
            names += [languages[k] if ok else UNKNOWN for k, ok in zip(scores.argmax(1), known)]
            best += [float(x) if ok else 0.0 for x, ok in zip(scores.max(1), known)]
        return pd.DataFrame({"lang_pred": names, "score": best})

    return identified(text)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` of every document (see :func:`language_of`)."""
    return docs.select(id_col, language_of(F.col(text_col), model).alias("_found")).select(id_col, "_found.*")
