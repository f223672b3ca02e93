"""Keeping a table's own columns apart from those that an operator adds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_aside(docs: DataFrame, text: str) -> DataFrame:
    """The column text, and all others together in the column row, so that no name of theirs can clash."""
    others = [F.col(c) for c in docs.columns if c != text]
    return docs.select(F.struct(*others, F.lit(None).alias("")).alias("row"), F.col(text).alias("text"))


def put_back(found: DataFrame, columns: list[str], text: str, **changed: Column) -> DataFrame:
    """The columns as they were before set_aside, but for the changed ones."""
    return found.select(*(changed.get(c, F.col("text") if c == text else F.col("row")[c]).alias(c) for c in columns))
