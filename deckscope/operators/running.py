"""Running totals over a global order without a single-partition window.

Rows are cut into ordered buckets (for example the day of a timestamp); each
bucket is summed with a window partitioned by bucket, and bucket offsets come
from a small window over one summary row per bucket.  The bucket column must
be monotone in the order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, value: str, order: Sequence[str], bucket: Column, out: str = "running") -> DataFrame:
    """Add ``out`` = sum of ``value`` over all rows up to and including this one
    in ``order``."""
    b = df.withColumn("_bucket", bucket)
    inside = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    b = b.withColumn("_in", F.sum(value).over(inside))
    sums = b.groupBy("_bucket").agg(F.sum(value).alias("_bucket_sum"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket: a small table.
    offsets = sums.select("_bucket", F.coalesce(F.sum("_bucket_sum").over(before), F.lit(0)).alias("_offset"))
    return (
        b.join(F.broadcast(offsets), "_bucket")
        .withColumn(out, F.col("_offset") + F.col("_in"))
        .drop("_bucket", "_in", "_offset")
    )
