"""Shared helpers: intermediate tables, input columns and batches of texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiclass.sources.tables import stored as stored

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, text`` alone, so that no other column can clash; null text is empty."""
    return docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))


def ascii_lower(column: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    return F.translate(column, ASCII_UPPER, ASCII_UPPER.lower())


def by_size(batches: Iterable[pd.DataFrame], chars: int) -> Iterator[pd.DataFrame]:
    """Cut frames with a ``text`` column so that each holds about ``chars`` characters or one text."""
    for frame in batches:
        part = frame["text"].str.len().cumsum() // chars
        for _, piece in frame.groupby(part, sort=False):
            yield piece
