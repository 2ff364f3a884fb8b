"""Deduplication and insert-if-absent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def earliest_row(df: DataFrame, key: str | Sequence[str], order: str | Sequence[str]) -> DataFrame:
    """Keep one row per key, the one with the smallest ``order``, by ranking rows
    within each key.

    Suited to wide rows with nearly unique keys (such as raw battles by battle
    id): one shuffle and one sort, where a struct-valued aggregation would sort
    the wide rows on both sides of the shuffle.  Rows tied on ``order`` must be
    identical copies."""
    keys = [key] if isinstance(key, str) else list(key)
    orders = [order] if isinstance(order, str) else list(order)
    rank = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in orders])
    return df.withColumn("_rank", F.row_number().over(rank)).where(F.col("_rank") == 1).drop("_rank")


def insert_if_absent(existing: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``incoming`` whose key is not in ``existing`` (ON CONFLICT DO NOTHING).

    Incoming rows repeating one key must already be reduced to one row."""
    return incoming.join(existing.select(*keys), list(keys), "left_anti")
