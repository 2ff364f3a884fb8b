"""Properties: exact rounding, order-free deck hashes, partition-count independence."""

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from deckscope.functions.ids import deck_hash
from deckscope.functions.rates import half_away_units_of_halves, rounded_units
from deckscope.plans import reports
from deckscope.plans.warehouse import warehouse_for
from tests.conftest import data_dir


def _half_away(q: Fraction) -> int:
    sign = -1 if q < 0 else 1
    q = abs(q)
    whole = q.numerator // q.denominator
    return sign * (whole + (1 if q - whole >= Fraction(1, 2) else 0))


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(1, 10**9)), min_size=200, max_size=200))
def test_rounded_percentages_are_exact(spark, pairs):
    pairs = pairs + [(23, 4000), (1, 8), (-1, 8), (5, 2000), (1, 3), (2, 3), (0, 7)]
    df = spark.createDataFrame(pairs, "a long, b long")
    got = df.select("a", "b", rounded_units("a", "b").alias("u"),
                    rounded_units("a", "b", digits=0, scale=1).alias("m")).collect()
    for r in got:
        assert r["u"] == _half_away(Fraction(100 * r["a"], r["b"]) * 100)
        assert r["m"] == _half_away(Fraction(r["a"], r["b"]))


def test_zero_denominator_is_null(spark):
    r = spark.createDataFrame([(3, 0)], "a long, b long").select(rounded_units("a", "b").alias("u")).first()
    assert r["u"] is None


@settings(max_examples=1, deadline=None)
@given(st.lists(st.integers(-10**6, 10**6), min_size=50, max_size=50))
def test_halves_round_away_from_zero(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t long")
    for r in df.select("t", half_away_units_of_halves("t").alias("u")).collect():
        assert r["u"] == _half_away(Fraction(r["t"], 2))


@settings(max_examples=1, deadline=None)
@given(st.lists(st.lists(st.integers(1, 99_999_999), min_size=0, max_size=9), min_size=20, max_size=20),
       st.randoms())
def test_deck_hash_ignores_card_order(spark, decks, rnd):
    rows = []
    for ids in decks:
        shuffled = list(ids)
        rnd.shuffle(shuffled)
        rows.append((ids, shuffled))
    df = spark.createDataFrame(rows, "a array<int>, b array<int>")
    out = df.select(deck_hash(F.col("a")).alias("x"), deck_hash(F.col("b")).alias("y")).collect()
    assert all(r["x"] == r["y"] for r in out)


def test_results_do_not_depend_on_partition_count(spark):
    wh = warehouse_for(spark, data_dir("sf0.01"))
    base = sorted(reports.card_pair_relations(wh).collect())
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert sorted(reports.card_pair_relations(wh).collect()) == base
        spark.conf.set("spark.sql.shuffle.partitions", "31")
        assert sorted(reports.card_pair_relations(wh).collect()) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
