"""Publishing the warehouse to a relational database over JDBC, and reading it
back in parallel.

Tables are written parents first, each with ``batchsize`` rows per INSERT batch
and ``num_partitions`` concurrent connections; reads of tables with a numeric
key are split into key ranges so executors read in parallel.  The caller
supplies the URL and connection properties (driver class, user, password).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckscope.sources.warehouse_store import PUBLIC_COLUMNS, TABLES, Warehouse

# Numeric column to split parallel reads on, per table.
SPLIT_COLUMN = {"decks": "deck_id", "deck_cards": "deck_id", "cards": "card_id", "participations": "deck_id"}


def publish_warehouse(wh: Warehouse, url: str, properties: dict, prefix: str = "", mode: str = "overwrite",
                      batchsize: int = 10000, num_partitions: int = 8) -> None:
    """Write the six tables (public columns) to ``url`` as ``<prefix><table>``."""
    for name in TABLES:
        df = wh.public(name)
        (df.write.mode(mode).option("batchsize", batchsize).option("numPartitions", num_partitions)
         .jdbc(url, f"{prefix}{name}", properties=properties))


def read_published(spark: SparkSession, url: str, properties: dict, name: str, prefix: str = "",
                   num_partitions: int = 8) -> DataFrame:
    """Read one published table, split into key ranges when it has a numeric key."""
    table = f"{prefix}{name}"
    col = SPLIT_COLUMN.get(name)
    if not col:
        return spark.read.jdbc(url, table, properties=properties)
    bounds = spark.read.jdbc(url, f"(SELECT MIN({col}) AS lo, MAX({col}) AS hi FROM {table}) b",
                             properties=properties).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=col, lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
                           numPartitions=num_partitions, properties=properties)


def publish_and_verify(spark: SparkSession, wh: Warehouse, url: str, properties: dict, prefix: str = "") -> DataFrame:
    """Publish, read back, and report table_name, rows_written, rows_read, rows_differing."""
    publish_warehouse(wh, url, properties, prefix)
    rows = []
    for name in TABLES:
        local = wh.public(name)
        remote = read_published(spark, url, properties, name, prefix).select(*PUBLIC_COLUMNS[name])
        remote = remote.select(*[F.col(c).cast(local.schema[c].dataType) for c in PUBLIC_COLUMNS[name]])
        diff = local.exceptAll(remote).count() + remote.exceptAll(local).count()
        rows.append((name, local.count(), remote.count(), diff))
    return spark.createDataFrame(rows, "table_name string, rows_written long, rows_read long, rows_differing long")
