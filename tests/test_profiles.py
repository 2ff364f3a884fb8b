"""Profiles merged batch by batch, in any order and repeated, equal one computation."""

import random

from pyspark.sql import functions as F

from deckscope.plans import profiles as P
from deckscope.plans.profiles_sql import PLAYER_PROFILES_SQL
from deckscope.plans.warehouse import raw_path, scratch_folder
from deckscope.sources.raw_batches import read_raw_batches
from tests.compare import duck, same_rows
from tests.conftest import data_dir


def test_profiles_job_matches_sql(spark):
    d = data_dir("sf0.01")
    cols, rows = duck(d, PLAYER_PROFILES_SQL)
    same_rows(P.upsert_player_profiles_job(spark, d), cols, rows)


def test_profiles_any_order_and_repeats(spark):
    d = data_dir("odd")
    raw = read_raw_batches(spark, raw_path(d))
    names = sorted(r[0] for r in raw.select("batch_file").distinct().collect())
    random.Random(11).shuffle(names)
    groups = [names[i::3] for i in range(3)]
    root = scratch_folder(spark, "test-profiles")
    for g in [groups[2], groups[0], groups[2], groups[1]]:
        P.merge_batch_into_profiles(spark, raw.where(F.col("batch_file").isin(g)), f"{root}/wh", f"{root}/p")
    cols, rows = duck(d, PLAYER_PROFILES_SQL)
    same_rows(P.player_profiles(spark, f"{root}/p"), cols, rows)
