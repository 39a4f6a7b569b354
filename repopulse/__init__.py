"""repopulse: activity analytics for software projects on Apache Spark.

The library turns weekly exports of repositories, commits, pull requests and
issues into cleaned silver tables, a daily activity fact, contributor and
repository dimensions, a 0-100 activity score per repository and a set of
data-quality checks.  Every operator is a function from DataFrames to a
DataFrame built from Spark's own column expressions, so Catalyst can push
filters and projections into the scans and Spark distributes all of the work.
"""

from datetime import date

#: Reference date of the shipped exports; the last activity lies on this day.
DEFAULT_AS_OF = date(2024, 1, 30)

__all__ = ["DEFAULT_AS_OF"]
