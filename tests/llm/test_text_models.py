"""Language, quality, likelihood, fingerprints, personal data, URL rules and the mix."""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from deckscope.llm import language, mixing, personal_data, quality, spot_signatures, subword_likelihood, url_rules
from tests.conftest import data_dir


def _docs(spark, name="sf0.01"):
    return spark.read.parquet(os.path.join(data_dir(name), "documents.parquet"))


def test_language_of_held_out_texts(spark):
    found = language.language_job(spark, data_dir("sf0.01")).join(_docs(spark).select("doc_id", "lang"), "doc_id")
    right = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 + 3 = 15")], "doc_id long, text string")
    rows = odd.select(language.language_of(F.col("text"), {"en": b"the and of", "de": b"der und das"}).alias("x")).collect()
    assert all(r.x.lang == "und" and r.x.rejected for r in rows)


def test_documents_without_any_label_are_kept(spark):
    docs = spark.createDataFrame([(1, "The dog.", None), (2, "12", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in language.keep_identified(docs).collect()] == [1]


def test_a_shared_header_does_not_fill_the_dictionary(spark):
    header, body = "shared header words " * 60, "proper text of the document " * 200
    docs = spark.createDataFrame([(i, header + body, "en") for i in range(40)], "doc_id long, text string, lang string")
    words = language.learn_dictionaries(docs)["en"].split()
    assert words.count(b"proper") > words.count(b"header")


def test_quality_of_held_out_texts(spark):
    labels = spark.read.parquet(os.path.join(data_dir("sf0.1"), "labels.parquet"))
    found = quality.quality_job(spark, data_dir("sf0.1")).join(labels, "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.97


def test_likelihood_sums_all_segmentations():
    scores = {f"<0x{x:02X}>": -12.0 for x in range(256)} | {"": -3.0, "▁": -4.0, "▁a": -2.0, "a": -2.5, "b": -3.5, "ab": -1.5, "é": -5.0}
    pieces = {k.encode(): v for k, v in scores.items() if k and k[0] != "<"} | {bytes([x]): -12.0 for x in range(256) if x not in b"ab"}

    def total(text: bytes) -> float:
        return 1.0 if not text else sum(np.exp(v) * total(text[len(k):]) for k, v in pieces.items() if text.startswith(k))

    words = ["ab", "abab", "é", "zb", "a"]
    found = subword_likelihood.Pieces(scores).likelihoods([x.encode() for x in words])
    assert np.allclose(found, [np.log(total(("▁" + x).encode())) for x in words])


def test_fingerprints_follow_the_text(spark):
    one, same, other = spot_signatures.signature_sets(pa.array(["The cat sat on the mat with a hat", "the CAT, sat on the mat with a hat!", "of mice"]))
    assert spot_signatures.fingerprint(one) == spot_signatures.fingerprint(same)
    assert spot_signatures.likeness(one, same) == 1 and spot_signatures.likeness(one, other) == 0
    docs = spark.createDataFrame([(i, "abcdefgh"[: i % 9] if i != 5 else None) for i in range(0, 40, 5)], "doc_id long, text string")
    texts = [r.text or "" for r in docs.orderBy("doc_id").collect()]
    edited = [x[: len(x) - len(x) // 4] + y[: len(x) // 4] for x, y in zip(texts, texts[1:] + texts[:1])]
    got = spot_signatures.edit_resistance(docs).orderBy("doc_id").collect()
    want = spark.createDataFrame([(i, x) for i, x in enumerate(edited)], "i int, x string").select(F.sha2("x", 256).alias("h"), "i")
    assert [r.edited_sha256 for r in got] == [r.h for r in want.orderBy("i").collect()]


@pytest.mark.parametrize("text", [
    "name | price | stock | colour | weight | height | width | depth | origin | maker | year | code",
    "kissa istuu ikkunalla katsoo lintuja jotka lentävät metsän yli kohti järveä illan tullen",
    "of the of the in the of a in the on the by the of the to a",
])
def test_texts_without_chains_keep_some_likeness_when_edited(text):
    one, edited, other = spot_signatures.signature_sets(pa.array([text, text + " added", "quite different words stand here instead"]))
    assert len(one) > 2 and 0.5 < spot_signatures.likeness(one, edited)
    assert spot_signatures.likeness(one, other) == 0


@pytest.mark.parametrize("text, spans", [
    ("mail a.b@c.de, or @x.y@z.org", ["email:5:13", "email:19:28"]),
    ("at 10.0.0.255 not 10.0.0.256", ["ip:3:13"]),
    ("card 4111 1111 1111 1111 ok", ["card:5:24"]),
    ("call +1 (212) 555-0100 now", ["phone:5:22"]),
    ("é +12 3", []), ("", []), ("@" * 1000 + "1" * 100_000, []),
])
def test_standard_identifiers(text, spans):
    # The identifiers are made up for the test.
    assert personal_data.span_text(personal_data.standard_spans(text)) == ",".join(spans)


def test_contexts_add_identifiers_and_masking_removes_them(spark):
    # Made-up phone numbers: the standard ones teach the context of the last.
    rows = [(i, f"w{i} reach me at phone +1 212 555 01{i:02} v{i}", i) for i in range(12)] + [(50, "my phone 212-555-0199 again", 3), (51, None, 0),
        (52, "my phone (212) 555-0199 again", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    assert len(found) == 15 and found[50].n_phone == 0 and found[50].spans == "phone:9:21" and found[51].spans == ""
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[50] == masked[52] == "my phone <phone> again" and masked[51] is None


def test_identifiers_are_counted_by_kind(spark):
    # The identifiers are made up for the test.
    docs = spark.createDataFrame([
        (1, "a@b.co c@d.eu 1.2.3.4 +49 170 1234567"), (2, "at 1.2.3.4 or 5.6.7.8"), (3, "a@b.co"),
        (4, "card 4111 1111 1111 1111"), (5, None)], "doc_id long, text string")
    found = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in personal_data.find_personal_data(docs).collect()}
    assert found == {1: (2, 1, 0, 1), 2: (0, 2, 0, 0), 3: (1, 0, 0, 0), 4: (0, 0, 1, 0), 5: (0, 0, 0, 0)}


@pytest.mark.parametrize("text, value, before", [
    ("my phone 212 555 0199, again", "212 555 0199", "phone _"),
    ("my phone (212) 555-0199 24 hours", "(212) 555-0199", "phone _"),
    ("my phone 555-0199 24 hours", "555-0199", "phone _"),
    ("my phone 01 23 45 67 89", "01 23 45 67 89", "phone _"),
    ("my card 4111 1111 1111 1112.", "4111 1111 1111 1112", "card _"),
])
def test_numbers_with_blanks_are_one_candidate(text, value, before):
    # The numbers are made up for the test.
    (kind, start, end, found, patterns), = personal_data._mentions(text, personal_data.standard_spans(text))
    assert personal_data.KINDS[-1 - kind] in text and text[start:end] == found == value and patterns[0] == "my " + before


def test_url_rules(spark):
    urls = ["https://WWW.example.com/en/1", "http://a.example.com/en/x?q", "http://example.com/de/", "http://x.net/es/1#a",
            "http://x.net/esp", "http://x.org/", "http://x.com", None, "no scheme", "http://x.net/es/1#a"]
    rules = spark.createDataFrame(list(url_rules.RULES), "rule string, verdict string")
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == {0: ("www.example.com/en/", "allow"), 1: ("example.com/en/", "block"), 2: ("com/", "allow"), 3: ("net/es/", "block"),
                   4: (None, "allow"), 5: (None, "allow"), 6: (None, "allow"), 7: (None, "allow"), 8: (None, "allow"), 9: ("net/es/", "block")}


def test_mix_meets_targets(spark):
    rows = mixing.plan_mix(_docs(spark, "odd")).collect()
    sizes, taken, target = {}, {}, {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 2 * r.size and (r.position is None) == (r.first_taken == 0)
    names = sorted((x for x in sizes if x is not None)) + [None] * (None in sizes)
    weight = {x: (5, 2, 1)[i % 3] for i, x in enumerate(names)}
    want, left = {}, set(names)
    while True:  # hand the excess of full sources to the others until none is above its limit
        rest = 1.5 * sum(sizes.values()) - sum(want.values())
        share = {x: rest * weight[x] / sum(weight[y] for y in left) for x in left}
        full = {x for x in left if share[x] > 2 * sizes[x]}
        if not full:
            break
        want |= {x: 2 * sizes[x] for x in full}
        left -= full
    want |= share
    for x in names:
        assert abs(target[x] - want[x]) < 1e-6 * max(1, want[x]) and abs(taken[x] - want[x]) <= 1
    order = [r.position for r in mixing.training_order(_docs(spark, "odd")).collect()]
    assert order == sorted(order)
    assert mixing.plan_mix(_docs(spark).limit(0)).count() == 0
