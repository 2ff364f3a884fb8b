"""Job parameters and the shared folder the jobs write intermediate tables to."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    """Closed interval of battle times, both ends included (BETWEEN semantics)."""

    start: _dt.datetime
    end: _dt.datetime

    @classmethod
    def of(cls, start: str, end: str) -> "Period":
        return cls(_dt.datetime.fromisoformat(start), _dt.datetime.fromisoformat(end))

    def contains(self, time_col: Column) -> Column:
        """Predicate on a TIMESTAMP_NTZ column; null times drop out.  Bounds are
        cast from text, so neither the session nor the process time zone applies."""
        lo = F.lit(self.start.isoformat(sep=" ")).cast("timestamp_ntz")
        hi = F.lit(self.end.isoformat(sep=" ")).cast("timestamp_ntz")
        return time_col.between(lo, hi)

    def date_range(self, date_col: Column) -> Column:
        """Predicate on the calendar-date partition column that covers the period,
        so that partition pruning skips whole days before any row is read."""
        return date_col.between(F.lit(self.start.date()), F.lit(self.end.date()))


# The reporting month used by the standard reports.
APRIL_2026 = Period.of("2026-04-01 00:00:00", "2026-04-30 00:00:00")
# The first half of 2026, used by the deck leaderboard.
H1_2026 = Period.of("2026-01-01 00:00:00", "2026-06-30 00:00:00")


def shared_folder(spark: SparkSession) -> str:
    """Folder shared by all executors for written intermediate tables and stream
    checkpoints: the cluster's ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return folder.rstrip("/")
