"""Higher-order array expressions that stay inside the JVM (no Python UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sorted_pairs(ids: Column) -> Column:
    """All pairs (a, b) with a < b of a sorted array of distinct values, as an
    array of structs ``{card1_id, card2_id}``.  k values give k(k-1)/2 pairs."""
    n = F.size(ids)
    return F.flatten(
        F.transform(
            ids,
            lambda x, i: F.transform(
                F.slice(ids, i + 2, F.greatest(n - i - 1, F.lit(0))),
                lambda y: F.struct(x.alias("card1_id"), y.alias("card2_id")),
            ),
        )
    )
