"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckscope.config import shared_folder
from deckscope.sources import files

_written: list[str] = []


def staged(table: DataFrame) -> DataFrame:
    """The same rows written once and read back: later steps neither repeat the work
    nor lose it with an executor.  The files stay until the folder is cleaned, or until the
    end of ``passing`` around the call."""
    spark = table.sparkSession
    path = f"{shared_folder(spark)}/staged-{uuid.uuid4().hex}"
    _written.append(path)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def numbered(table: DataFrame, name: str) -> DataFrame:
    """The staged rows with a number of their own each, which tells repeated rows apart."""
    return staged(table.withColumn(name, F.monotonically_increasing_id()))


@contextmanager
def passing(spark: SparkSession) -> Iterator[None]:
    """Deletes at its end the tables staged meanwhile: what depends on them must be
    written by then."""
    before = len(_written)
    yield
    for path in _written[before:]:
        files.remove_own(spark, path)
    del _written[before:]
