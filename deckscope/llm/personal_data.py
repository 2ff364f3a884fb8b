"""Finds personal data: by fixed forms first, then by the contexts they appear in.

Emails, IP addresses, payment cards and phone numbers of standard form are the seeds.
The words beside them become lexical patterns.  Patterns and the identifiers they
surround form a graph: a pattern is as good as the identifiers it surrounds, an
identifier as good as the best pattern around it, and the scores are passed back and
forth a few times.  Patterns that end up reliable point out identifiers which the
standard forms miss, such as a phone number without a country code.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deckscope.llm.staging import numbered, staged

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
# Reliable patterns that every masking task holds; if there are more, spans are joined.
MOST_PATTERNS = 200_000
# Different seeds that a pattern must surround, and the score it must reach.
LEAST_SEEDS = 5
LEAST_SCORE = 0.8

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"(?<![^\t-\r ])[^\t-\r 0-9@]*+[0-9@][^\t-\r ]*+")
# What an identifier of a kind looks like when it lacks the standard form.
_LOOSE = (
    ("email", re.compile(r"[\w.%+-]+(?:@|\(at\)|\[at\])[\w.-]+")),
    ("ip", re.compile(r"[0-9]{1,3}(?:[.:][0-9]{1,3}){3}")),
    ("card", re.compile(r"[0-9]{4}-?[0-9]{4}-?[0-9]{4}-?[0-9]{2,7}")),
    ("phone", re.compile(r"\(?[0-9]{2,5}\)?(?:[-./]?[0-9]{2,5}){2,4}")),
)
# The same for numbers written in groups with single blanks between them.
_END = r"(?=[.,;:!?\"'<>]*+(?![^\t-\r ]))"
_SPACED_CARD = re.compile(r"[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{2,7}" + _END)
_SPACED_PHONE = re.compile(
    r"\(?[0-9]{2,5}\)?[-./ ]?[0-9]{2,5}(?:(?: [0-9]{2,8}){1,3}|(?:[-./]?[0-9]{2,5}){1,3})" + _END)
_FOUND = "array<struct<start: int, kind: int, end: int>>"
_MENTIONS = "array<struct<kind: int, start: int, end: int, value: string, patterns: array<string>>>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        if domain := _DOMAIN.match(text, at):
            start = at
            while start > free and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                free = domain.end()
                yield start, free
        at = text.find("@", max(at + 1, free))


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def standard_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of identifiers of standard form, in order; kind by its place
    in ``KINDS``, positions in code points."""
    spans = [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                spans.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def _patterns(text: str, start: int, end: int) -> list[str]:
    """Lexical patterns around a span: the word before, the two before, the one after."""
    before = text[max(0, start - 60) : start].lower().split()[-2:]
    after = text[end : end + 30].lower().split()[:1]
    return [" ".join(before[i:]) + " _" for i in range(len(before))] + [f"_ {x}" for x in after]


def _loose_span(text: str, start: int, end: int, limit: int) -> tuple[int, int] | None:
    """Kind and end of the identifier of loose form that begins with the token start:end
    and lies before ``limit``.  A token that is a phone number by itself doesn't take in the numbers after it."""
    if m := _SPACED_CARD.match(text, start, limit):
        return 2, m.end()
    for kind, (_, form) in enumerate(_LOOSE):
        if form.fullmatch(text, start, end):
            return kind, end
    if m := _SPACED_PHONE.match(text, start, limit):
        return 3, m.end()
    return None


def _mentions(text: str, spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, str, list[str]]]:
    """The standard spans (kind as it is) and the loose ones (kind below 0: -1 - kind)
    with their value and patterns."""
    for start, kind, end in spans:
        yield kind, start, end, text[start:end].lower(), _patterns(text, start, end)
    taken = iter(spans)
    span = next(taken, None)
    free = 0
    for m in _TOKEN.finditer(text):
        while span and span[2] <= m.start():
            span = next(taken, None)
        if m.start() < free or span and span[0] < m.end() or len(m[0]) > 100:
            continue
        core = m[0].strip(".,;:!?\"'<>")
        start = m.start() + m[0].find(core)
        if found := _loose_span(text, start, start + len(core), span[0] if span else len(text)):
            kind, free = found
            yield -1 - kind, start, free, text[start:free].lower(), _patterns(text, start, free)


def span_text(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _scan(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        text = text or ""
        spans = standard_spans(text)
        rows.append((spans, hashlib.sha256(span_text(spans).encode()).hexdigest(), list(_mentions(text, spans))))
    return pd.DataFrame(rows, columns=["base", "base_sha256", "mentions"])


def reliable_patterns(mentions: DataFrame) -> DataFrame:
    """``pattern`` and ``kind`` of the patterns that reliably surround one kind.

    ``mentions`` has kind (below 0 for identifiers of loose form), value and pattern.
    Each round scores a pattern by the mean belief in its different identifiers and then
    sets the belief in a loose identifier to the best score around it; belief in a seed
    stays 1 for its own kind.  Values and patterns are counted before they are joined.
    """
    kind = F.when(F.col("kind") < 0, -1 - F.col("kind")).otherwise(F.col("kind"))
    edges = staged(mentions.select("pattern", "value", kind.alias("kind"), (F.col("kind") >= 0).cast("int").alias("seed"))
                   .groupBy("pattern", "value", "kind").agg(F.max("seed").alias("seed")))
    # A pattern is judged by all it surrounds, of any kind.
    around = edges.groupBy("pattern").agg(F.count("*").alias("all"))
    belief = edges.select("value", "kind", F.col("seed").cast("double").alias("belief")).groupBy("value", "kind").agg(
        F.max("belief").alias("belief"))
    for _ in range(ROUNDS):
        scores = staged(
            edges.join(belief, ["value", "kind"]).groupBy("pattern", "kind")
            .agg(F.sum("belief").alias("sum"), F.sum("seed").alias("seeds"))
            .join(around, "pattern")
            .select("pattern", "kind", "seeds", (F.col("sum") / F.col("all")).alias("score")))
        belief = edges.join(scores.where(F.col("seeds") >= LEAST_SEEDS), ["pattern", "kind"], "left").groupBy(
            "value", "kind").agg(F.greatest(F.max("seed").cast("double"), F.coalesce(F.max("score"), F.lit(0.0))).alias("belief"))
    return scores.where((F.col("seeds") >= LEAST_SEEDS) & (F.col("score") >= LEAST_SCORE)).select("pattern", "kind")


def _count(spans: str, kind: int) -> Column:
    """How many spans are of a kind."""
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")


def _joined(spans: Column) -> Column:
    """Spans as kind:start:end, by start and then kind."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda x: F.concat_ws(
        ":", F.element_at(names, x["kind"] + 1), x["start"].cast("string"), x["end"].cast("string"))), ",")


def _scanned(docs: DataFrame) -> DataFrame:
    scan = F.pandas_udf(_scan, f"base {_FOUND}, base_sha256 string, mentions {_MENTIONS}")
    return docs.select("doc_id", scan("text").alias("x")).select("doc_id", "x.*")


def _by_pattern(scanned: DataFrame) -> DataFrame:
    mentions = scanned.select("doc_id", F.explode("mentions").alias("m")).select("doc_id", "m.*")
    return mentions.select("doc_id", "kind", "start", "end", "value", F.explode("patterns").alias("pattern"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document the counts of each kind in standard form, a checksum of those spans,
    all spans including those found by context, and how many the context added.

    Needs a unique doc_id and text; other columns are ignored.  A null text is empty.
    """
    scanned = staged(_scanned(docs))
    by_pattern = _by_pattern(scanned)
    loose = by_pattern.where("kind < 0").withColumn("kind", -1 - F.col("kind"))
    added = (
        loose.join(reliable_patterns(by_pattern), ["pattern", "kind"]).groupBy("doc_id")
        .agg(F.collect_set(F.struct("start", "kind", "end")).alias("added"))
    )
    more = F.coalesce("added", F.array().cast(_FOUND))
    counts = [_count("base", kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)]
    return scanned.drop("mentions").join(added, "doc_id", "left").select(
        "doc_id", *counts, "base_sha256", _joined(F.concat("base", more)).alias("spans"),
        F.size(more).cast("long").alias("n_by_context"))


def personal_data_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def _mask(text: str, spans: list[tuple[int, int, int]]) -> str:
    out, free = [], 0
    for start, kind, end in spans:
        if end > free:
            out += [text[free:start], f"<{KINDS[kind]}>"] if start >= free else []
            free = end
    return "".join(out) + text[free:]


def _masked_by(patterns: frozenset[tuple[str, int]]) -> Callable[[pd.Series], pd.Series]:
    """Masks texts, given the reliable patterns and the kind that each points out."""

    def mask(text: str | None) -> str | None:
        if not text:
            return text
        spans = standard_spans(text)
        if patterns:
            spans = sorted({*spans, *((start, -1 - kind, end) for kind, start, end, _, around in _mentions(text, spans)
                                      if kind < 0 and any((x, -1 - kind) in patterns for x in around))})
        return _mask(text, spans) if spans else text

    return lambda texts: pd.Series([mask(x) for x in texts], dtype=object)


def _masked_at(texts: pd.Series, spans: pd.Series) -> pd.Series:
    found = ([(int(a), KINDS.index(k), int(b)) for k, a, b in (x.split(":") for x in (s or "").split(",") if x)] for s in spans)
    return pd.Series([_mask(t, s) if s else t for t, s in zip(texts, found)], dtype=object)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """All documents, with every span replaced by its kind in angle brackets; overlapping
    spans become one.  n_chars, where present, follows the new text.  Rows may repeat, and
    other columns stay as they are.

    The texts are read twice, to learn the patterns and to mask.  Only if the patterns are too many to
    send to every task, the spans are found by document and joined to the texts."""
    texts = docs.select(F.lit(0).alias("doc_id"), "text")
    found = reliable_patterns(_by_pattern(_scanned(texts))).limit(MOST_PATTERNS + 1).collect()
    whole = docs.select(F.struct("*").alias("whole"), F.col("text"))
    if len(found) <= MOST_PATTERNS:
        masked = whole.withColumn("masked", F.pandas_udf(_masked_by(frozenset(map(tuple, found))), "string")("text"))
    else:
        rows = numbered(whole, "row")
        spans = find_personal_data(rows.select(F.col("row").alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "spans")
        masked = rows.join(spans, "row").withColumn("masked", F.pandas_udf(_masked_at, "string")("text", "spans"))
    changed = {"text": F.col("masked"), "n_chars": F.when(
        F.col("masked") == F.col("text"), F.col("whole.n_chars") if "n_chars" in docs.columns else None).otherwise(
        F.length("masked").cast("long"))}
    return masked.select(*[changed.get(c, F.col("whole")[c]).alias(c) for c in docs.columns])
