"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames; :mod:`repopulse.llm.jobs`
applies them to a folder of Parquet tables (``documents``, ``pages``,
``embeddings``, ``benchmark``, ``labels``).
"""
