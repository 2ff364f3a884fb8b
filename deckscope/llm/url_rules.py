"""Judges URLs by rules for hosts and paths.

A rule is a host with a path, such as ``example.com/en/``, and holds for the host, its
subdomains and everything below the path.  Each URL is expanded into all the host
suffixes and path prefixes a rule could name; these meet the rules by a short hash
prefix, the full digest confirms, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
DEFAULT = "allow"
PREFIX_DIGITS = 8


def _host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for null or without ://."""
    after = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise(F.lit(""))
    host = F.regexp_extract(after, r"^([^/?#]*)", 1)
    path = F.regexp_extract(after, r"^[^/?#]*(/[^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT) -> DataFrame:
    """``page_id``, ``host``, ``path``, the deciding ``rule`` (null if none fits) and the
    ``verdict`` (the default if none fits) for every row of page_id and url.

    ``rules`` has rule (host, then a path that ends in /) and verdict.  The longest rule
    wins, of equally long ones the one with the longer host, then blocking.  URLs are
    judged once however many pages share them.  A URL without a path fits no rule.
    """
    rules = rules.select(
        "rule", "verdict", F.sha2("rule", 256).alias("digest"),
        F.size(F.split(F.substring_index("rule", "/", 1), r"\.")).alias("labels"),
        (F.size(F.split("rule", "/")) - 1).alias("slashes"))
    deepest = rules.agg(F.max("labels").alias("labels"), F.max("slashes").alias("slashes")).first()
    host, path = _host_and_path(F.col("url"))
    pages = pages.select("page_id", "url").select("page_id", host.alias("host"), path.alias("path"))
    places = pages.select("host", "path").distinct().where("path != ''")
    # No rule names more labels or folders than the deepest one.
    suffixes = F.array(*(F.substring_index("host", ".", -n) for n in range(1, (deepest["labels"] or 0) + 1)))
    prefixes = F.filter(
        F.array(*(F.concat(F.substring_index("path", "/", n), F.lit("/")) for n in range(1, (deepest["slashes"] or 0) + 1))),
        lambda prefix: F.startswith("path", prefix))
    expressions = (
        places.select("host", "path", F.explode(F.array_distinct(suffixes)).alias("suffix"),
                      F.array_distinct(prefixes).alias("prefixes"))
        .select("host", "path", "suffix", F.explode("prefixes").alias("prefix"))
        .select("host", "path", F.sha2(F.concat("suffix", "prefix"), 256).alias("digest"))
        .withColumn("short", F.substring("digest", 1, PREFIX_DIGITS))
    )
    keyed = rules.withColumn("short", F.substring("digest", 1, PREFIX_DIGITS)).withColumnRenamed("digest", "full")
    rank = F.struct(F.length("rule"), F.length(F.substring_index("rule", "/", 1)), F.col("verdict") == "block")
    decided = (
        expressions.join(keyed, "short").where("digest = full")
        .groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), rank).alias("best"))
    )
    return pages.join(decided, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def url_verdicts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on the URL of every page by the standard rules."""
    rules = spark.createDataFrame(list(RULES), "rule string, verdict string")
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), rules)
