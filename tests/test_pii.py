"""Personal-data findings and masking against Python's regex engine."""

from __future__ import annotations

import json
import re

import pytest
from pyspark.sql import functions as F

from shoplake.functions import pii
from shoplake.operators import privacy
from shoplake.plans import queries
from shoplake.sources import tables as io
from tests.conftest import tables_dir
from tests.test_decode import py_decode

EMAIL = re.compile(pii.EMAIL)
PHONE = re.compile(pii.PHONE)
TOKEN = re.compile(r"[A-Za-z0-9_]+")


def py_findings(text):
    """(info_type, start, length, likelihood) of every finding, by brute force."""
    if not text:
        return []
    out = [("EMAIL_ADDRESS", m.start() + 1, len(m.group()), "VERY_LIKELY") for m in EMAIL.finditer(text)]
    out += [("PHONE_NUMBER", m.start() + 1, len(m.group()), "LIKELY") for m in PHONE.finditer(text)]
    for m in TOKEN.finditer(text):
        if len(m.group()) == 16 and m.group().isdigit() and m.group().isascii():
            before = text[max(0, m.start() - 20):m.start()]
            level = "LIKELY" if ("NIK" in before or "KTP" in before) else "POSSIBLE"
            out.append(("INDONESIA_NIK", m.start() + 1, 16, level))
    return out


def py_mask(text):
    if text is None:
        return None
    chars = list(text)
    for pattern in (EMAIL, PHONE):
        for m in pattern.finditer(text):
            for i in range(m.end() - 4, m.end()):
                chars[i] = "*"
    return "".join(chars)


# Made-up texts for the test: fake addresses, numbers and national ids.
TEXTS = [
    "mail ana@example.com now",
    "call +62 812-5550-0123",
    "a@example.org, +1 (202) 555-0147",
    "NIK 9999990101900001",
    "ref 9999990101900001",
    "KTP: 1234567890123456 and x1234567890123456 and 12345678901234567",
    "",
    None,
    " ".join(f"u{i}@ex.com" for i in range(101)),
    "é+62 812 5550 0123, ünïcödé b@x.co.id",
]


def test_fixed_texts(spark):
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(TEXTS)], "item_key string, text string") \
        .select(F.lit("t").alias("source"), "item_key", "text")
    found = {}
    for r in privacy.inspect(df).collect():
        found.setdefault(int(r.item_key), []).append((r.info_type, r.start, r.length, r.likelihood))
    for i, t in enumerate(TEXTS):
        assert sorted(found.get(i, [])) == sorted(py_findings(t))
    masked = {int(r.item_key): (r.masked_text, r.changed) for r in privacy.mask(df).collect()}
    for i, t in enumerate(TEXTS):
        assert masked[i][0] == py_mask(t)
        assert masked[i][1] == (t is not None and py_mask(t) != t)
    capped = privacy.capped(df).where("item_key = '8'").collect()
    assert len(capped) == 100 and max(r.start for r in capped) < TEXTS[8].rindex("u100@")


@pytest.mark.parametrize("source,reader,column,key", [
    ("documents", io.read_documents, "text", "doc_id"),
    ("pages", io.read_pages, "html", "page_id"),
])
def test_findings_and_masks_match_python(spark, source, reader, column, key):
    df = reader(spark, tables_dir("sf0.01"))
    texts = {str(r[key]): r[column] for r in df.collect()}
    got = {}
    for r in queries.inspect_pii_findings(spark, tables_dir("sf0.01")).where(F.col("source") == source).collect():
        got.setdefault(r.item_key, []).append((r.info_type, r.start, r.length, r.likelihood))
    for k, t in texts.items():
        assert sorted(got.get(k, [])) == sorted(py_findings(t)), k
    masked = {r.item_key: r.masked_text for r in
              queries.mask_pii_text(spark, tables_dir("sf0.01")).where(F.col("source") == source).collect()}
    for k, t in texts.items():
        assert masked[k] == py_mask(t)
        if t is not None:
            assert len(masked[k]) == len(t)


def test_likely_and_summary_are_consistent(spark):
    root = tables_dir("odd")
    all_found = queries.inspect_pii_findings(spark, root)
    likely = queries.likely_pii_findings(spark, root)
    assert likely.where(F.col("likelihood") == "POSSIBLE").count() == 0
    assert likely.count() == all_found.where(F.col("likelihood") != "POSSIBLE").count()
    summary = queries.pii_findings_summary(spark, root)
    assert summary.agg(F.sum("findings")).first()[0] == all_found.count()


def test_masked_search_queries(spark):
    msgs = io.read_click_messages(spark, tables_dir("odd"))
    want = {}
    for r in msgs.select("message_id", "payload").distinct().collect():
        payload = bytes(r.payload)
        if py_decode(payload)[0] is None:
            query = json.loads(payload.decode("utf-8")).get("query")
            if isinstance(query, str):
                want[r.message_id] = py_mask(query)
    got = {r.message_id: r.masked_query for r in queries.mask_click_search_queries(spark, tables_dir("odd")).collect()}
    assert got == want
    assert any("*" in v for v in got.values())


def test_many_matches_in_one_text(spark):
    # Made-up addresses for the test, thousands in one cell.
    text = "start " + " ".join(f"user{i}@mail{i % 7}.example.com" for i in range(3000)) + " end"
    df = spark.createDataFrame([("0", text)], "item_key string, text string") \
        .select(F.lit("t").alias("source"), "item_key", "text")
    got = sorted((r.info_type, r.start, r.length, r.likelihood) for r in privacy.inspect(df).collect())
    assert got == sorted(py_findings(text))
