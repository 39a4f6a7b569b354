"""Text expressions: label normalisation and commit-message classification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Conventional-commit change types recognised at the start of a message.
COMMIT_TYPES = ["feat", "fix", "docs", "style", "refactor", "perf", "test", "build", "ci", "chore", "revert"]


def normalise_label(label: Column) -> Column:
    """Trim white space and lower-case a label; empty results become NULL."""
    cleaned = F.lower(F.regexp_replace(label, r"(?U)^\s+|\s+$", ""))
    return F.when(cleaned != "", cleaned)


def first_line(message: Column) -> Column:
    """First line of a message with its leading white space removed; NULL becomes ''."""
    return F.regexp_extract(F.coalesce(message, F.lit("")), r"^[^\S\r\n]*([^\r\n]*)", 1)


def commit_type(message: Column) -> Column:
    """Change type stated at the start of a commit message.

    ``merge`` and ``revert`` for git's own ``Merge ``/``Revert `` subjects, a
    conventional-commit type when the first word is one of :data:`COMMIT_TYPES`
    followed by ``:``, ``!:`` or a parenthesised scope then ``:`` (case
    ignored), and ``other`` for everything else.
    """
    line = first_line(message)
    pattern = r"(?i)^(" + "|".join(COMMIT_TYPES) + r")(!:|:|\([^)]*\):)"
    conventional = F.lower(F.regexp_extract(line, pattern, 1))
    return (
        F.when(line.startswith("Merge "), F.lit("merge"))
        .when(line.startswith("Revert "), F.lit("revert"))
        .when(conventional != "", conventional)
        .otherwise(F.lit("other"))
    )
