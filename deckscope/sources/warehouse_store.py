"""The Parquet warehouse: six tables plus the quarantine, one folder each.

``battles`` and ``participations`` are partitioned by ``battle_date`` so that
period reports read only the days they cover.  Tables are read with explicit
schemas, so an empty table (no files yet) reads as an empty DataFrame.
"""

from __future__ import annotations

import hashlib
import threading
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from deckscope.config import shared_folder
from deckscope.sources import files

TABLES = ("players", "battles", "decks", "cards", "deck_cards", "participations")
PARTITION_COLUMN = {"battles": "battle_date", "participations": "battle_date"}

S, L, I, B = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType()
NTZ, D = T.TimestampNTZType(), T.DateType()
# A card as played, as kept on each participation.
CARD = T.StructType([T.StructField("id", L), T.StructField("name", S), T.StructField("rarity", S)])


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


SCHEMAS = {
    "players": _schema(("player_id", S), ("nick", S), ("level", I), ("first_seq", L), ("first_side", I)),
    "battles": _schema(("battle_id", S), ("battle_time", NTZ), ("arena", S), ("game_mode", S),
                       ("ingest_seq", L), ("battle_date", D)),
    "decks": _schema(("deck_id", L), ("deck_hash", S)),
    "cards": _schema(("card_id", I), ("name", S), ("rarity", S), ("first_seq", L), ("first_side", I),
                     ("first_pos", I)),
    "deck_cards": _schema(("deck_id", L), ("card_id", I)),
    "participations": _schema(("player_id", S), ("battle_id", S), ("deck_id", L), ("trophies_before", I),
                              ("trophies_after", I), ("is_winner", B), ("battle_time", NTZ), ("side", I),
                              ("ingest_seq", L), ("player_name", S), ("arena", S), ("game_mode", S),
                              ("rival_id", S), ("rival_deck_id", L), ("crowns", L), ("rival_crowns", L),
                              ("deck_hash", S), ("card_ids", T.ArrayType(I)), ("cards", T.ArrayType(CARD)),
                              ("battle_date", D)),
    "rejects": _schema(("ingest_seq", L), ("batch_file", S), ("battle_id", S), ("reason", S)),
}
# The columns each table exposes to users; the rest are bookkeeping of the loader.
PUBLIC_COLUMNS = {
    "players": ["player_id", "nick", "level"],
    "battles": ["battle_id", "battle_time", "arena", "game_mode"],
    "decks": ["deck_id", "deck_hash"],
    "cards": ["card_id", "name", "rarity"],
    "deck_cards": ["deck_id", "card_id"],
    "participations": ["player_id", "battle_id", "deck_id", "trophies_before", "trophies_after", "is_winner"],
    "rejects": ["ingest_seq", "batch_file", "battle_id", "reason"],
}


@dataclass
class Warehouse:
    players: DataFrame
    battles: DataFrame
    decks: DataFrame
    cards: DataFrame
    deck_cards: DataFrame
    participations: DataFrame
    rejects: DataFrame
    location: str | None = None

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def public(self, name: str) -> DataFrame:
        return self.table(name).select(*PUBLIC_COLUMNS[name])


def table_path(target: str, name: str) -> str:
    return f"{target.rstrip('/')}/{name}"


def write_table(df: DataFrame, target: str, name: str, mode: str = "overwrite") -> None:
    """Write one table in its stored column order, partitioned where it is."""
    cols = [f.name for f in SCHEMAS[name].fields]
    out = df.select(*cols)
    part = PARTITION_COLUMN.get(name)
    writer = out.write.mode(mode)
    if part:
        # Rebalance so each day lands in few files; AQE splits a hot day.
        out = out.hint("rebalance", part)
        writer = out.write.mode(mode).partitionBy(part)
    writer.parquet(table_path(target, name))


def read_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    path = table_path(target, name)
    if not files.exists(spark, path):
        return spark.createDataFrame([], SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_warehouse(spark: SparkSession, target: str) -> Warehouse:
    tables = {n: read_table(spark, target, n) for n in (*TABLES, "rejects")}
    return Warehouse(location=target, **tables)


# ---------------------------------------------------------------- cached loads

_COMPLETE = "_COMPLETE"
# Bumped whenever the stored layout changes, so older builds are not reused.
_LAYOUT = "v5"
_lock = threading.Lock()
_known: dict[str, str] = {}


def input_fingerprint(spark: SparkSession, raw_path: str) -> str:
    """Digest of the input files' paths, sizes and modification times."""
    sig = files.file_signature(spark, raw_path)
    return hashlib.sha256(repr(sig).encode()).hexdigest()[:24]


def loaded_warehouse(spark: SparkSession, raw_path: str, builder, fresh: bool = False) -> Warehouse:
    """The warehouse loaded from ``raw_path``, built once per input version.

    Builds go to a fresh folder under the shared folder and are marked complete
    only after every table is written; later calls, in this or another process,
    reuse the completed build.  ``builder(spark, raw_path, target)`` does the load;
    ``fresh`` forces a new build, which later calls then reuse.
    """
    with _lock:
        fp = input_fingerprint(spark, raw_path)
        root = f"{shared_folder(spark)}/deckscope/warehouses/{_LAYOUT}-{fp}"
        if fp in _known and not fresh and files.exists(spark, f"{_known[fp]}/{_COMPLETE}"):
            return read_warehouse(spark, _known[fp])
        for build in [] if fresh else files.list_dirs(spark, root):
            if files.exists(spark, f"{build}/{_COMPLETE}"):
                _known[fp] = build
                return read_warehouse(spark, build)
        target = f"{root}/{uuid.uuid4().hex}"
        builder(spark, raw_path, target)
        files.touch(spark, f"{target}/{_COMPLETE}")
        _known[fp] = target
        return read_warehouse(spark, target)
