"""Hierarchical packing of documents into training sequences of several lengths.

A document fills whole windows of the longest size first.  What is left goes to
the shortest tier of windows that holds it, so that long contexts are not
filled with short texts.  Each tier is packed from the longest rest down; a
window's gap takes the longest rests of shorter tiers that fit, and the last
bit is cut from the shortest rest.  Every sequence is thus full and as long as
a power of two, and none needs padding.  Sequences, longest first, are dealt
into step groups of equally many tokens.

Documents are packed where they are read, a bounded number at a time: nothing
is shuffled, and no task holds more than one such pool.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: The id that ends every document.
END_OF_DOCUMENT = 1
#: Tokens packed together at most, unless a single document has more, and documents.
POOL_TOKENS, POOL_DOCUMENTS = 4_000_000, 10_000
#: How the vocabulary's texts are cut before its merges apply.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_SCHEMA = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, sequence_tokens long, step_group long"


@lru_cache(maxsize=1)
def tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-pair encoding whose ranks the file lists, with its end-of-text mark as the last id."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": len(ranks)})


@lru_cache(maxsize=1)
def patient_tokenizer(path: str) -> Tokenizer:
    """The same encoding from its JSON file: several times slower, but without a limit on white space."""
    return Tokenizer.from_file(path)


def token_ids(text: str, path: str) -> list[int]:
    """The ids of a text of any length; ``path`` names the rank file, beside which the JSON file lies."""
    try:
        return tokenizer(path).encode(text, allowed_special="all")
    except ValueError:  # a run of white space too long for the pattern that cuts the text
        return patient_tokenizer(os.path.splitext(path)[0] + ".json").encode(text, add_special_tokens=False).ids


def pack(lengths: list[int], longest: int, shortest: int) -> list[list[tuple[int, int, int]]]:
    """Sequences as lists of (document, start, length), longest first, each as long as a power of two.

    ``lengths`` are the documents' tokens.  Only the last rests, which cannot
    fill a window of the shortest tier, make sequences below ``shortest``.
    """
    sequences = [[(k, start, longest)] for k, n in enumerate(lengths) for start in range(0, n - longest + 1, longest)]
    rests = sorted((n % longest, k, n - n % longest) for k, n in enumerate(lengths) if n % longest)
    left = sum(r[0] for r in rests)
    while rests:
        window = max(shortest, 1 << (rests[-1][0] - 1).bit_length())
        while window > left:
            window //= 2
        sequence, gap = [], window
        while gap:
            at = bisect_right(rests, (gap, len(lengths), 0)) - 1
            if at >= 0:
                n, k, start = rests.pop(at)
            else:  # none fits whole: cut the shortest
                n, k, start = rests.pop(0)
                insort(rests, (n - gap, k, start + gap))
                n = gap
            sequence.append((k, start, n))
            gap -= n
        sequences.append(sequence)
        left -= window
    return sorted(sequences, key=lambda s: -sum(p[2] for p in s))


def _packed(pool: list[tuple[object, np.ndarray]], first: int, longest: int, shortest: int, step_tokens: int) -> tuple[pd.DataFrame, int]:
    rows, dealt, number = [], 0, first
    for number, sequence in enumerate(pack([len(ids) for _, ids in pool], longest, shortest), first):
        offset, total = 0, sum(p[2] for p in sequence)
        for k, start, length in sequence:
            name, ids = pool[k]
            rows.append((name, start, length, crc32(ids[start : start + length].tobytes()), len(ids), number, offset, total, first + dealt // step_tokens))
            offset += length
        dealt += total
    return pd.DataFrame(rows, columns=["id", *(c.split()[0] for c in PIECE_SCHEMA.split(", "))]), number + 1


def pack_documents(
    docs: DataFrame, ranks: str = "byte_bpe_50k.tiktoken", id_col: str = "doc_id", text_col: str = "text", longest: int = 2048, shortest: int = 256, step_tokens: int = 65536
) -> DataFrame:
    """Pack every document's tokens, with END_OF_DOCUMENT at the end, into sequences of at most ``longest`` tokens.

    ``ranks`` is a tokenizer's rank file, or its name in the folder that the
    executors' environment variable TOKENIZER_DIR names.  ``longest`` and
    ``shortest`` are powers of two and bound the tiers; ``step_tokens`` is a
    multiple of ``longest``.  A NULL text is an empty one.  Ids may repeat.

    Returns one row per piece of a document: ``id_col``; ``start``, the
    document's tokens before it; ``length``; ``ids_crc32``, the checksum of
    its ids as little-endian unsigned 32-bit integers; ``doc_tokens``;
    ``sequence_id``; ``offset`` in the sequence; ``sequence_tokens``; and
    ``step_group``.  Groups have ``step_tokens`` tokens each, but for the last
    of a pool.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def packed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), ranks)
        pool, tokens, number = [], 0, TaskContext.get().partitionId() << 40
        for frame in frames:
            for name, text in zip(frame["id"], frame["text"]):
                pool.append((name, np.array([*token_ids(text, path), END_OF_DOCUMENT], "<u4")))
                tokens += len(pool[-1][1])
                if tokens >= POOL_TOKENS or len(pool) >= POOL_DOCUMENTS:
                    rows, number = _packed(pool, number, longest, shortest, step_tokens)
                    pool, tokens = [], 0
                    yield rows
        if pool:
            yield _packed(pool, number, longest, shortest, step_tokens)[0]

    return texts.mapInPandas(packed, f"id {texts.schema['id'].dataType.simpleString()}, {PIECE_SCHEMA}").withColumnRenamed("id", id_col)
