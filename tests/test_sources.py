"""Sources and sinks: seed files round trip, flattening, empty folders, arrival order."""

import os
import tempfile

from pyspark.sql import functions as F

from deckscope.functions.schema import flatten_records, snake_case
from deckscope.plans.warehouse import raw_path, scratch_folder
from deckscope.sources.raw_batches import read_raw_batches, with_arrival_order, write_raw_batches
from tests.conftest import data_dir


def test_snake_case():
    assert [snake_case(n) for n in ("elixirCost", "maxLevel", "iconUrls", "id")] == [
        "elixir_cost", "max_level", "icon_urls", "id"]


def test_flatten_keeps_lists(spark):
    df = spark.createDataFrame([((1, ("a", 2)), [1, 2])], "s struct<x: int, inner: struct<yName: string, z: int>>, l array<int>")
    out = flatten_records(df)
    assert out.columns == ["s_x", "s_inner_y_name", "s_inner_z", "l"]
    assert out.first()["l"] == [1, 2]


def test_empty_batch_folder_reads_as_no_rows(spark):
    empty = tempfile.mkdtemp(prefix="no-batches-")
    assert read_raw_batches(spark, empty).count() == 0


def test_raw_batches_respect_the_file_size_bound(spark):
    raw = read_raw_batches(spark, raw_path(data_dir("sf0.001")))
    out = scratch_folder(spark, "test-raw-files")
    write_raw_batches(raw, out, max_rows=150)
    back = with_arrival_order(read_raw_batches(spark, out))
    assert back.count() == raw.count()
    assert back.groupBy("file_name").count().agg(F.max("count")).first()[0] <= 150
