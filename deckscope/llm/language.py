"""Identifies the language of whole texts by compression.

Each language has a zstandard dictionary of raw sample text.  A text is lower-cased,
what lies between its letters becomes one blank, and every piece of it is compressed
with every dictionary; the language whose dictionary leaves the fewest bytes is the
answer, and the text is rejected if the runner-up does as well or almost so.  Short
pieces keep a long text from becoming its own dictionary.

A text of a few words can be too short for any dictionary to save a byte.  That says
nothing against it, so it is kept, and its words decide: the language whose sample
uses them most is the answer.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The sample behind a dictionary: one labelled text from each of so many hash buckets
# of doc_id, and so many characters of each, from a place that differs between texts so
# that a header they share doesn't fill the dictionary.
SAMPLE_TEXTS = 64
SAMPLE_CHARS = 1000
PIECE_BYTES = 2048
# Bytes that the winner must save on the runner-up, as a share of the runner-up's.
LEAST_MARGIN = 0.002
UNKNOWN = "und"
_BETWEEN_LETTERS = re.compile(r"[\W\d_]+")


def _letters(text: str) -> bytes:
    return _BETWEEN_LETTERS.sub(" ", text.lower()).strip().encode("utf-8", "surrogatepass")


def _coder(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Compressor that starts from the dictionary and also uses its short matches."""
    settings = zstandard.ZstdCompressionParameters.from_level(
        5, dict_size=len(dictionary), min_match=4, write_content_size=False, write_dict_id=False)
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=settings)


def learn_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """Raw-content dictionary of each language among rows of doc_id, text and lang.
    Rows without text or language are left out.  The result is bounded by the number
    of languages: each holds ``SAMPLE_TEXTS * SAMPLE_CHARS`` characters at most."""
    turn = F.xxhash64("doc_id")
    places = F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1
    start = F.pmod(F.xxhash64("doc_id", F.lit("place")), places).cast("int") + 1
    rows = (
        labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
        .select("lang", F.pmod(turn, F.lit(SAMPLE_TEXTS)).alias("bucket"), turn.alias("turn"),
                F.col("text").substr(start, F.lit(SAMPLE_CHARS)).alias("text"))
        .groupBy("lang", "bucket").agg(F.min_by("text", "turn").alias("text"))
        .orderBy("lang", "bucket").collect()
    )
    texts: dict[str, list[bytes]] = {}
    for row in rows:
        texts.setdefault(row["lang"], []).append(_letters(row["text"]))
    return {lang: b" ".join(own) for lang, own in texts.items()}


def language_of(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """Struct of ``lang`` (``und`` for null and for text without a letter), ``score`` (0 to 1: half for a tie,
    nearer to 1 the more bytes the language saves) and ``rejected`` (no letter, or too
    narrow a margin though a dictionary shortens the text).  Ties go to the first
    language by name.  A text that no dictionary shortens has the language whose sample
    uses its words most or, if none has them, its letters.  Without dictionaries every text is ``und``, and those with letters
    are not rejected."""
    names = sorted(dictionaries)

    @F.pandas_udf("lang string, score double, rejected boolean")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coders = [_coder(dictionaries[name]) for name in names]
        uses = [Counter(dictionaries[name].split()) for name in names]
        letters = [Counter(dictionaries[name]) for name in names]
        # What a piece takes besides its own bytes when it is stored as it is.
        frame = len(coders[0].compress(b"a")) - 1 if coders else 0

        def by_words(data: bytes) -> str:
            known = [sum(math.log1p(own[word]) for word in data.split()) for own in uses]
            if not any(known):
                known = [sum(math.log((own[x] + 1) / (own.total() + 256)) for x in data) for own in letters]
            return names[known.index(max(known))]

        def one(text: str | None) -> tuple[str, float, bool]:
            data = _letters(text or "")
            if not data or not coders:
                return UNKNOWN, 0.0, not data
            pieces = [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
            sizes = [sum(len(coder.compress(piece)) for piece in pieces) for coder in coders]
            best = min(sizes)
            if best >= len(data) + frame * len(pieces):
                return by_words(data), 0.5, False
            at = sizes.index(best)
            rest = min(sizes[:at] + sizes[at + 1 :], default=2 * best)
            return names[at], rest / (rest + best), rest - best < LEAST_MARGIN * rest

        for batch in batches:
            yield pd.DataFrame([one(x) for x in batch], columns=["lang", "score", "rejected"])

    return identify(text)


def held_out(doc_id: Column) -> Column:
    """Documents that no dictionary is learned from: a fixed quarter by checksum."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def language_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, by dictionaries learned outside the held-out quarter.
    One row per document; an empty table gives no rows."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    dictionaries = learn_dictionaries(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        language_of(F.col("text"), dictionaries).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose language is clear; their columns stay as they are.  If none has
    a label to learn from, all documents with letters are kept."""
    dictionaries = learn_dictionaries(docs)
    return docs.where(~language_of(F.col("text"), dictionaries)["rejected"])
