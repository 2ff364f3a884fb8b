"""Loading the warehouse from raw battle batches.

The raw batches are streamed twice: once to quarantine rows that cannot be
loaded, once to validate, keep the earliest arrival of each battle id and
unpivot into battle sides.  The sides are written once, partitioned by day; the
other tables are projected from them, parents first (players, battles, decks,
cards, then deck_cards).  Last, the sides take their place as the
``participations`` table, the state later merges compare against: a warehouse
that has it is whole, and a load that stopped earlier is simply repeated.  Only
the deduplication and the per-key first-seen aggregations shuffle.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckscope.config import shared_folder
from deckscope.operators.normalize import battle_sides, loaded_battles, warehouse_tables
from deckscope.operators.validate import battle_rejects, checked_battles, valid_battles
from deckscope.sources import files
from deckscope.sources.raw_batches import read_raw_batches
from deckscope.sources.warehouse_store import (
    SCHEMAS,
    TABLES,
    Warehouse,
    loaded_warehouse,
    read_warehouse,
    table_path,
    write_table,
)

RAW_TABLE = "battle_batches.parquet"


def raw_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/{RAW_TABLE}"


def sides_path(target: str) -> str:
    """The loaded battle sides of a warehouse: its ``participations`` table,
    partitioned by battle_date, the state later merges compare against."""
    return table_path(target, "participations")


def write_sides(sides: DataFrame, path: str, mode: str = "overwrite", days: str = "dynamic", dealt: bool = False) -> None:
    """Write sides in the stored participations layout: one folder per day, sorted by
    player, so that a report on one player skips the pages of all others.  An
    overwrite replaces the days written (``dynamic``) or the whole table (``static``).
    Sides that are ``dealt`` by day already, as those of newly loaded battles, aren't shuffled."""
    out = sides.select(*[f.name for f in SCHEMAS["participations"].fields])
    if not dealt:
        out = out.hint("rebalance", "battle_date")
    writer = out.sortWithinPartitions("battle_date", "player_id").write.mode(mode).partitionBy("battle_date")
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", days)
    writer.parquet(path)


def stage_sides(spark: SparkSession, raw: DataFrame, staging: str) -> DataFrame:
    """Validate, keep the earliest arrival per battle id, unpivot, and write the
    sides to ``staging`` partitioned by day; returns them read back (lineage cut)."""
    sides = battle_sides(loaded_battles(valid_battles(checked_battles(raw))))
    write_sides(sides, staging, days="static", dealt=True)
    return spark.read.schema(SCHEMAS["participations"]).parquet(staging)


def load_warehouse(spark: SparkSession, raw: DataFrame, target: str, replace: bool = False) -> Warehouse:
    """Load raw battles into the warehouse at ``target``.

    A warehouse that is there already takes the battles in as a further batch, so
    loading the same input again changes nothing and a load split into several runs
    ends in the tables of one.  With ``replace`` the input becomes the whole content; if
    that stops midway in a warehouse with content, it must be repeated with ``replace``.
    ``participations`` keeps every loaded side, so batches can be merged exactly."""
    if not replace and files.exists(spark, sides_path(target)):
        from deckscope.plans.merge import merge_raw_batch

        merge_raw_batch(spark, raw, target)
        return read_warehouse(spark, target)
    # The quarantine and the load each stream the raw batches once.  Caching the
    # validated rows instead would hold wide nested batches in executor memory.
    checked = checked_battles(raw)
    sides = battle_sides(loaded_battles(valid_battles(checked)))
    return write_warehouse(spark, sides, battle_rejects(checked), target, dealt=True)


def write_warehouse(spark: SparkSession, sides: DataFrame, rejects: DataFrame, target: str, dealt: bool = False) -> Warehouse:
    """Write a whole warehouse from its battle sides (``dealt``: see ``write_sides``) and
    its rejects, the sides last."""
    write_table(rejects, target, "rejects")
    staging = f"{target.rstrip('/')}/_sides/{uuid.uuid4().hex}"
    write_sides(sides, staging, days="static", dealt=dealt)
    sides = spark.read.schema(SCHEMAS["participations"]).parquet(staging)
    write_tables(derived_tables(sides), target)
    if files.exists(spark, sides_path(target)):
        write_sides(sides, sides_path(target), days="static")
        files.remove_own(spark, staging)
    else:
        files.rename(spark, staging, sides_path(target))
    return read_warehouse(spark, target)


def derived_tables(sides: DataFrame) -> dict:
    """The tables projected from stored sides (all but participations, which
    the sides are)."""
    tables = warehouse_tables(sides)
    tables.pop("participations")
    return tables


PARENTS = ("players", "battles", "decks", "cards")
CHILDREN = ("deck_cards", "participations")


def write_tables(tables: dict, target: str, mode: str = "overwrite") -> None:
    """Write the parent tables, then the child tables.  Tables of one tier are
    independent, so their jobs are submitted together and share the cluster."""
    for tier in (PARENTS, CHILDREN):
        names = [n for n in tier if n in tables]
        with ThreadPoolExecutor(max_workers=len(names) or 1) as pool:
            for f in [pool.submit(write_table, tables[n], target, n, mode) for n in names]:
                f.result()


def table_counts(wh: Warehouse, names=(*TABLES, "rejects")) -> DataFrame:
    """One row per table: table_name, row_count."""
    parts = [
        wh.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        for n in names
    ]
    return reduce(DataFrame.unionByName, parts)


def _build(spark: SparkSession, path: str, target: str) -> None:
    load_warehouse(spark, read_raw_batches(spark, path), target, replace=True)


def warehouse_for(spark: SparkSession, data_dir: str) -> Warehouse:
    """The warehouse of ``data_dir``'s raw batches, loaded once per input version
    into the shared folder and reused by every report."""
    return loaded_warehouse(spark, raw_path(data_dir), _build)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/deckscope/{purpose}/{uuid.uuid4().hex}"


# ------------------------------------------------------------------------ jobs


def load_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw batches into a fresh warehouse, which later reports reuse;
    row count of each table and of the rejects."""
    return table_counts(loaded_warehouse(spark, raw_path(data_dir), _build, fresh=True))


def battle_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that cannot be loaded, with the first failing check."""
    return battle_rejects(checked_battles(read_raw_batches(spark, raw_path(data_dir))))


def warehouse_players_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse_for(spark, data_dir).public("players")


def warehouse_battles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse_for(spark, data_dir).public("battles")


def warehouse_decks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse_for(spark, data_dir).public("decks")


def warehouse_cards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse_for(spark, data_dir).public("cards")


def warehouse_deck_cards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse_for(spark, data_dir).public("deck_cards")


def warehouse_participations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse_for(spark, data_dir).public("participations")
