"""Mixes sources to target weights along a curriculum.

Every source has a weight that ramps linearly over the training run.  The integral
of the ramp sets how many words the source supplies in all, the shape of the ramp
sets when: a document's place in its source's supply is turned into a training
position by inverting the source's cumulative demand, and the documents are
range-sorted by position.

Everything is DataFrame expressions.  The running word count of a source is built
from small slots of its documents, so a source of any size is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Weights at the start and the end of training, dealt to the sources in name order
# and repeated; over the whole run they amount to 5, 2 and 1.
RAMPS = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))
VOLUME = 1.5
MOST_REPEATS = 2
SLOT_ROWS = 4096


def n_words(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, ramps=RAMPS, volume: float = VOLUME) -> DataFrame:
    """Words each source is to supply: the volume shared by integrated weight, where no
    source gives more than ``MOST_REPEATS`` times its size and the excess goes to the
    others by weight.  One row per source is sorted here, never the documents.

    A source is full at the common level ``words per weight`` if its limit divided by
    its weight lies below it; the level follows from the running sums in that order.
    """
    by_name = Window.orderBy("source_key")
    turn = (F.row_number().over(by_name) - 1) % len(ramps)
    ramp = F.element_at(F.array(*[F.struct(F.lit(a).alias("start"), F.lit(b).alias("end")) for a, b in ramps]),
                        (turn + 1).cast("int"))
    rows = (
        sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
        .withColumn("ramp", ramp)
        .withColumn("weight", (F.col("ramp.start") + F.col("ramp.end")) / 2)
        .withColumn("limit", F.lit(float(MOST_REPEATS)) * F.col("source_size"))
    )
    every = Window.partitionBy()
    earlier = Window.orderBy(F.col("limit") / F.col("weight"), "source_key").rowsBetween(Window.unboundedPreceding, -1)
    rows = (
        rows.withColumn("total", F.sum("source_size").over(every) * volume)
        .withColumn("open_weight", F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
        .withColumn("full", F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
        .withColumn("level", (F.col("total") - F.col("full")) / F.col("open_weight"))
        .withColumn("open", F.col("level") * F.col("weight") <= F.col("limit"))
        .withColumn("common", F.min(F.when(F.col("open"), F.struct(-F.col("open_weight"), "level"))).over(every)["level"])
    )
    target = F.least(F.col("common") * F.col("weight"), F.col("limit"))
    tilt = (F.col("ramp.start") - F.col("ramp.end")) / (F.col("ramp.start") + F.col("ramp.end"))
    return rows.select("source_key", "source_size", target.alias("target"), tilt.alias("tilt"))


def training_time(share: Column, tilt: Column) -> Column:
    """When a source has supplied this share of its words: the inverse of the integral
    of a weight that falls (tilt > 0) or rises (tilt < 0) linearly over time 0 to 1."""
    sum_ = 1 + tilt
    root = F.sqrt(F.greatest(sum_ * sum_ - 4 * tilt * share, F.lit(0.0)))
    return F.when(F.abs(tilt) < 1e-9, share).otherwise(2 * share / (sum_ + root))


def plan_mix(docs: DataFrame, ramps=RAMPS, volume: float = VOLUME, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: its size, its source's size and target, the words taken
    from it with repeats counted, and the training positions (0 to 1) of its first and
    second use, null where it is not used.

    Needs doc_id, text and source; other columns are ignored but for those to keep.  Null or blank texts have
    size 0 and are never taken; a null source is a source of its own, the last in order.
    Documents are used in the order of a hash of doc_id, rows that share one in the order
    of their text, so reruns agree.  An empty table gives an empty plan.
    """
    key = F.when(F.col("source").isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), "source"))
    rows = docs.select("doc_id", "source", key.alias("source_key"), n_words(F.col("text")).alias("size"),
                       F.xxhash64("doc_id").alias("turn"), F.xxhash64("text").alias("text_turn"), *keep)
    sizes = rows.drop(*keep).checkpoint()
    slots = sizes.count() // SLOT_ROWS + 1
    slot = F.floor((F.col("turn") / 2.0**64 + 0.5) * slots)
    sizes, rows = sizes.withColumn("slot", slot), (rows if keep else sizes).withColumn("slot", slot)
    before_slot = Window.partitionBy("source_key").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sizes.groupBy("source_key", "slot").agg(F.sum("size").alias("slot_size"))
        .select("source_key", "slot", F.coalesce(F.sum("slot_size").over(before_slot), F.lit(0)).alias("offset"))
        .join(source_targets(sizes, ramps, volume), "source_key")
    )
    in_slot = Window.partitionBy("source_key", "slot").orderBy("turn", "doc_id", "text_turn").rowsBetween(Window.unboundedPreceding, 0)
    rows = (
        rows.withColumn("upto", F.sum("size").over(in_slot))
        .join(offsets, ["source_key", "slot"])
        .withColumn("before", F.col("offset") + F.col("upto") - F.col("size"))
        .withColumn("demand", F.floor("target"))
    )

    def part(begin: Column) -> Column:
        return F.greatest(F.least(F.col("demand") - begin, F.col("size")), F.lit(0))

    again = F.col("before") + F.col("source_size")
    rows = rows.withColumn("first_taken", part(F.col("before"))).withColumn("second_taken", part(again))

    def position(begin: Column, taken: str) -> Column:
        middle = (begin + F.col(taken) / 2) / F.col("demand")
        return F.when(F.col(taken) > 0, training_time(middle, F.col("tilt")))

    return rows.select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("first_taken") + F.col("second_taken")).alias("taken"), "first_taken", "second_taken",
        position(F.col("before"), "first_taken").alias("position"),
        position(again, "second_taken").alias("second_position"), *keep,
    )


def mix_plan_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mix of all documents, in the order in which training first meets them."""
    return plan_mix(spark.read.parquet(f"{sf_dir}/documents.parquet")).orderBy(F.asc_nulls_last("position"), "doc_id")


def training_order(docs: DataFrame) -> DataFrame:
    """The documents as training reads them: one row per use, range-sorted by position,
    with the words taken from that use.  A document used twice has two rows.  Rows may
    repeat; each is a document of its own.  Columns named position or taken are replaced."""
    use = F.explode(F.filter(F.array(
        F.struct(F.col("position"), F.col("first_taken").alias("taken")),
        F.struct(F.col("second_position").alias("position"), F.col("second_taken").alias("taken")),
    ), lambda x: x["taken"] > 0))
    whole = F.struct(*[F.col(c) for c in docs.columns if c not in ("position", "taken")])
    rows = docs.select("doc_id", "text", "source", whole.alias("whole"))
    return plan_mix(rows, keep=("whole",)).select("whole", use.alias("use")).select("whole.*", "use.*").orderBy("position", "doc_id")
