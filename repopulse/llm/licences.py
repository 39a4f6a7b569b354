"""Licence texts, found by the digest of their canonical form.

Letter case, punctuation, white space, copyright statements and equivalent
spellings don't matter: two texts that differ in nothing else have one digest.
A document is a licence if its entire text has the digest of a known one.  The
same lookup on each line of a document finds notices, the sentences that name
a work's licence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from importlib import resources

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.sources.workspace import checkpointed

#: Words whose spellings count as equal, in lower case and without punctuation.
SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holder",
    "copyright holders": "copyright holder",
    "acknowledgement": "acknowledgment",
    "favour": "favor",
    "fulfil": "fulfill",
    "organisation": "organization",
    "recognise": "recognize",
    "per cent": "percent",
    "https": "http",
}
#: How sentences that put a work under a licence begin, and the names that end them.
OPENINGS = ("Licensed under", "Released under", "Distributed under", "This work is licensed under", "This project is licensed under", "This software is licensed under")
NAMES = {
    "the Apache License, Version 2.0": "Apache-2.0",
    "the Apache License 2.0": "Apache-2.0",
    "the Apache License, Version 2.0 (the License)": "Apache-2.0",
    "the MIT License": "MIT",
    "the ISC License": "ISC",
    "the BSD 2-Clause License": "BSD-2-Clause",
    "the BSD 3-Clause License": "BSD-3-Clause",
    "the GNU General Public License, version 2": "GPL-2.0-only",
    "the GNU General Public License, version 3": "GPL-3.0-only",
    "the GNU Lesser General Public License, version 2.1": "LGPL-2.1-only",
    "the GNU Lesser General Public License, version 3": "LGPL-3.0-only",
    "the Mozilla Public License, version 2.0": "MPL-2.0",
    "CC0 1.0": "CC0-1.0",
    "CC BY 4.0": "CC-BY-4.0",
    "CC BY-SA 4.0": "CC-BY-SA-4.0",
    "CC BY-NC 4.0": "CC-BY-NC-4.0",
    "a Creative Commons Attribution 4.0 International License": "CC-BY-4.0",
    "a Creative Commons Attribution-ShareAlike 4.0 International License": "CC-BY-SA-4.0",
    "a Creative Commons Attribution-NonCommercial 4.0 International License": "CC-BY-NC-4.0",
}
NOTICES = {f"{opening} {name}.": licence for opening in OPENINGS for name, licence in NAMES.items()}
#: Many licences go on with advice on their use, which copies often leave out.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"

_WORD = re.compile(r"[^\W_]+")
#: Words that follow "copyright", or the item mark "(c)", where a licence speaks of it and names nobody.
_PROSE = (
    r"also|and|are|claims?|disclaimers?|doctrines?|holders?|if|including|infringement|interests?|laws?|licen[cs]\w*|like|line|more|notices?|of|on|or|owner\w*"
    r"|patents?|permissions?|protect\w*|representations|resulting|statements?|then|those|treaty|under|you"
)
#: A line that says whose the copyright is: the word or sign, then a sign, a year, a placeholder or a name.
_COPYRIGHT = re.compile(
    rf"[\W_]*(?:©|copyright\W*(?:\(c\)|©|[\d<\[{{])|copyright\b(?!\W*(?:(?:{_PROSE})\b|the(?:\W+(?:software|library|program)\b|\W*$)|$))"
    rf"|(?<=\()c\)(?!\W*(?:(?:{_PROSE}|the)\b|$)))"
)


def _usual(words: str) -> str:
    words = f" {words} "
    for spelling, usual in SPELLINGS.items():
        words = words.replace(f" {spelling} ", f" {usual} ")
    return words


def canonical(text: str | None) -> tuple[str, list[str]]:
    """The words that identify a licence text: of the entire text, wherever its lines break, and of every line that has any."""
    lines = []
    for line in (text or "").lower().split("\n"):
        words = "" if _COPYRIGHT.match(line) else " ".join(_WORD.findall(line))
        if words:
            lines.append(words)
    return _usual(" ".join(lines)).strip(), [x.strip() for x in _usual(" \n ".join(lines)).split("\n") if x.strip()]


def digests(texts: DataFrame) -> DataFrame:
    """Adds ``digest`` of the entire ``text``, NULL without a word, and ``parts``, the distinct digests of its lines; drops the text."""

    def digested(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [canonical(t) for t in frame["text"]]
            whole = [sha256(words.encode()).hexdigest() if words else None for words, _ in found]
            yield frame.drop(columns="text").assign(digest=whole, parts=[list({sha256(x.encode()).hexdigest() for x in lines}) for _, lines in found])

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in texts.drop("text").schema)
    return texts.mapInPandas(digested, f"{kept}, digest string, parts array<string>")


def known_licences(spark: SparkSession) -> DataFrame:
    """``licence_id`` and ``text`` of the licences and notices that come with the library."""
    files = [file for folder in ("licences", "notices") for file in resources.files("repopulse.llm").joinpath(folder).iterdir()]
    texts = [(file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in files]
    for name, text in texts[:]:
        terms, end, _ = text.partition(_END_OF_TERMS)
        texts += [(name, terms), (name, terms + end)] if end else []
    return spark.createDataFrame(texts + [(name, notice) for notice, name in NOTICES.items()], "licence_id string, text string")


def find_licences(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licence that each document is, and those that its lines name.

    ``known`` has ``licence_id`` and ``text``; of equal texts, the id that
    sorts first counts.  Returns one row per document: ``id_col``; ``digest``
    of the entire text, NULL if it has no word; ``licence_id``, NULL if no
    known text has that digest; and ``notices``, the sorted licences of lines
    that are a known text as a whole.  Ids are unique.
    """
    known = digests(known.select("licence_id", "text")).where("digest IS NOT NULL").groupBy("digest").agg(F.min("licence_id").alias("licence_id"))
    known = checkpointed(known)
    texts = digests(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    # Few lines are a known text: this keeps them before anything is shuffled.
    lines = texts.select("id", F.explode("parts").alias("digest")).join(known, "digest")
    named = lines.groupBy("id").agg(F.array_sort(F.collect_set("licence_id")).alias("notices"))
    whole = texts.select("id", "digest").join(known, "digest", "left")
    found = whole.join(named, "id", "left")
    return found.select(F.col("id").alias(id_col), "digest", "licence_id", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
