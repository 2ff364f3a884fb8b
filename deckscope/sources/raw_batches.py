"""Raw battle batches: one row per battle as fetched from a player's battle log.

Nested API objects were flattened to ``parent_child`` columns (``arena_name``)
with lists kept nested; some batches carry the struct form (``arena.name``)
instead, and a scan over mixed batches may see either or both.  The helpers here
resolve a field from whatever form the schema holds, so loaders never depend on
one writer's choice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CARD = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("level", T.LongType()),
    T.StructField("max_level", T.LongType()),
    T.StructField("rarity", T.StringType()),
    T.StructField("elixir_cost", T.LongType()),
    T.StructField("evolution_level", T.LongType()),
    T.StructField("star_level", T.LongType()),
])
SUPPORT_CARD = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("level", T.LongType()),
    T.StructField("max_level", T.LongType()),
    T.StructField("rarity", T.StringType()),
])
SIDE = T.StructType([
    T.StructField("tag", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("starting_trophies", T.LongType()),
    T.StructField("trophy_change", T.LongType()),
    T.StructField("crowns", T.LongType()),
    T.StructField("king_tower_hit_points", T.LongType()),
    T.StructField("elixir_leaked", T.DoubleType()),
    T.StructField("clan", T.StructType([T.StructField("tag", T.StringType()), T.StructField("name", T.StringType())])),
    T.StructField("cards", T.ArrayType(CARD)),
    T.StructField("support_cards", T.ArrayType(SUPPORT_CARD)),
    T.StructField("princess_towers_hit_points", T.ArrayType(T.LongType())),
])
ID_NAME = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])

RAW_BATTLE = T.StructType([
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("batch_file", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("battle_time", T.StringType()),
    T.StructField("is_ladder_tournament", T.BooleanType()),
    T.StructField("arena_id", T.LongType()),
    T.StructField("arena_name", T.StringType()),
    T.StructField("game_mode_id", T.LongType()),
    T.StructField("game_mode_name", T.StringType()),
    T.StructField("deck_selection", T.StringType()),
    T.StructField("league_number", T.LongType()),
    T.StructField("team", T.ArrayType(SIDE)),
    T.StructField("opponent", T.ArrayType(SIDE)),
    T.StructField("arena", ID_NAME),
    T.StructField("game_mode", ID_NAME),
])


def read_raw_batches(spark: SparkSession, path: str) -> DataFrame:
    """Scan raw batch Parquet (a file, a folder of batch files or a glob).

    Files may hold the flat form of arena and game mode, the struct form or both;
    all are read with one schema, in which a form that a file lacks is null.  Use
    :func:`arena_name` and friends to read fields.  A folder with no batch files yet
    reads as no rows."""
    from deckscope.sources import files

    if files.is_empty_folder(spark, path):
        return spark.createDataFrame([], RAW_BATTLE)
    return spark.read.schema(RAW_BATTLE).parquet(path)


def with_arrival_order(raw: DataFrame) -> DataFrame:
    """Add ``file_name`` and ``row_index`` from the scan's file metadata: the order
    batch files were written in when no ``ingest_seq`` was recorded (file names
    sort as text, so part10 precedes part2)."""
    return raw.select("*", F.col("_metadata.file_name").alias("file_name"),
                      F.col("_metadata.row_index").alias("row_index"))


def _has(df: DataFrame, name: str) -> bool:
    return name in df.columns


def _struct_field(df: DataFrame, parent: str, field: str) -> Column | None:
    if not _has(df, parent):
        return None
    dtype = df.schema[parent].dataType
    if isinstance(dtype, T.StructType) and field in dtype.fieldNames():
        return F.col(parent).getField(field)
    return None


def _flat_or_nested(df: DataFrame, flat: str, parent: str, field: str) -> tuple[Column, Column]:
    flat_col = F.col(flat) if _has(df, flat) else F.lit(None).cast("string")
    nested = _struct_field(df, parent, field)
    nested_col = nested if nested is not None else F.lit(None).cast("string")
    return flat_col, nested_col


def arena_name(df: DataFrame) -> Column:
    """Flat ``arena_name`` unless null or empty, else the struct's ``arena.name``."""
    flat, nested = _flat_or_nested(df, "arena_name", "arena", "name")
    return F.coalesce(F.nullif(flat, F.lit("")), nested)


def game_mode_name(df: DataFrame) -> Column:
    """Flat ``game_mode_name`` unless null or empty, else ``game_mode.name``."""
    flat, nested = _flat_or_nested(df, "game_mode_name", "game_mode", "name")
    return F.coalesce(F.nullif(flat, F.lit("")), nested)


def field_forms(df: DataFrame, flat: str, parent: str, field: str) -> Column:
    """'flat', 'struct' or 'none': which form carries a field in a raw row."""
    flat_col, nested = _flat_or_nested(df, flat, parent, field)
    return (
        F.when(flat_col.isNotNull() & (flat_col != ""), F.lit("flat"))
        .when(nested.isNotNull(), F.lit("struct"))
        .otherwise(F.lit("none"))
    )


def first_side(side_list: str) -> Column:
    """The first player of a side list (``team`` or ``opponent``); null when the
    list is null or empty.  2v2 partners are ignored by the warehouse."""
    return F.get(F.col(side_list), 0)


def write_raw_batches(raw: DataFrame, path: str, max_rows: int = 20000, mode: str = "append") -> None:
    """Write raw battles as Parquet batch files of at most ``max_rows`` rows."""
    raw.write.mode(mode).option("maxRecordsPerFile", max_rows).parquet(path)
