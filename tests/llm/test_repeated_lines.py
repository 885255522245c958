"""Dropping frequent lines against a plain Python version, with documents coming and going."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.llm import cuckoo, repeated_lines
from shoplake.llm.repeated_lines import LineIndex
from tests.llm.test_operators import docs_of, words

UPPER = "".join(map(chr, range(65, 91)))


def plain_version(texts, counted, least_docs, least_chars):
    """Lines, dropped lines and remaining text of each of ``texts``, with lines counted over ``counted``."""
    def key(line):
        return line.strip(" \t\n\x0b\f\r").translate(str.maketrans(UPPER, UPPER.lower()))

    docs = {}
    for t in counted:
        for k in {key(line) for line in (t or "").split("\n")}:
            docs[k] = docs.get(k, 0) + 1
    out = []
    for t in texts:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < least_chars or docs.get(key(x), 0) < least_docs]
        out.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(21)
    common = [words(rng, 5) for _ in range(30)] + ["é", "ÄÖ Ü", "  Spaced\t", " x", "", "日本"]
    vary = [str, str.upper, lambda x: f"\t{x} \r", lambda x: f"{x}\x1c"]
    docs = ["\n".join(rng.choice(vary)(rng.choice(common)) if rng.random() < .4 else words(rng, 6) for _ in range(rng.randint(1, 15)))
            for _ in range(150)]
    return [*docs, None, "", "\n\n", docs[0], docs[0], "x\n" * 5000]


def test_lines_match_a_plain_version(spark, texts, tmp_path):
    docs = docs_of(spark, texts)
    for least_docs, least_chars in ((10, 1), (4, 3)):
        index = LineIndex(spark, f"{tmp_path}/{least_docs}", least_docs, least_chars, shards=4)
        index.add(docs, 0)
        want = plain_version(texts, texts, least_docs, least_chars)
        for filter_bytes in (repeated_lines.FILTER_BYTES, 0):
            got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in index.clean(docs, filter_bytes).collect()}
            assert [got[i] for i in range(1, len(texts) + 1)] == want


def test_removed_documents_bring_lines_back(spark, texts, tmp_path):
    index = LineIndex(spark, str(tmp_path), 6, shards=4)

    def agrees(present):
        for filter_bytes in (repeated_lines.FILTER_BYTES, 0):
            got = sorted((r.n_lines, r.n_dropped, r.text) for r in index.clean(docs_of(spark, present), filter_bytes).collect())
            assert got == sorted(plain_version(present, present, 6, 1))

    parts = [texts[:40], texts[40:120], texts[120:]]
    for update, part in enumerate(parts):
        index.add(docs_of(spark, part), update)
        agrees([t for p in parts[:update + 1] for t in p])
    for _ in range(2):  # as after a failure
        index.remove(docs_of(spark, parts[1]), 3)
        agrees(parts[0] + parts[2])
    index.add(docs_of(spark, parts[1]), 4)
    agrees(texts)


def test_filters_forget_only_deleted_keys():
    keys = np.random.default_rng(5).integers(-2**63, 2**63 - 1, (30_000, 2))
    held = cuckoo.CuckooFilter.for_keys(15_000)
    held.insert(keys)
    held.delete(keys[::2])
    asked = cuckoo.ShardedFilter({0: held}, 1)
    assert asked.contains(keys[1::2]).all() and asked.contains(keys[::2]).mean() < 0.001
    crowded = cuckoo.CuckooFilter.for_keys(1)
    same = np.repeat(keys[:1], 20, 0)
    crowded.insert(same)
    crowded.delete(same[:19])
    assert cuckoo.ShardedFilter({0: crowded}, 1).contains(same[:1]).all()
    crowded.delete(same[:1])
    assert not cuckoo.ShardedFilter({0: crowded}, 1).contains(same[:1]).any()


def test_lines_confused_by_a_filter_stay(spark, texts, tmp_path):
    index = LineIndex(spark, str(tmp_path), 10, shards=2)
    index.add(docs_of(spark, texts), 0)
    # Filters that hold every line, as if all fingerprints were alike.
    every = index._counts([0]).select(index._shard(), "hi", "lo", F.lit(1).cast("long").alias("docs"))
    index._write_filters(every, 0, [])
    got = sorted((r.n_lines, r.n_dropped, r.text) for r in index.clean(docs_of(spark, texts)).collect())
    assert got == sorted(plain_version(texts, texts, 10, 1))


def test_empty_and_odd_tables(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path), 2)
    index.add(docs_of(spark, []), 0)
    assert index.clean(docs_of(spark, [])).count() == 0
    rows = spark.createDataFrame([(None, "a\nb", 1), (None, "a\nb", 1), (3, "a", 2)], "doc_id long, text string, n_lines long")
    index.add(rows, 1)
    assert sorted(r.text for r in index.clean(rows).collect()) == ["", "", ""]
