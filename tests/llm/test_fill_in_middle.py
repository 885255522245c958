"""Fill-in-the-middle texts against a plain Python version, and their way back."""

from __future__ import annotations

import hashlib
import random
import re

from shoplake.llm import fill_in_middle as fim
from tests.llm.test_operators import docs_of, words


def plain_version(doc_id, text, seed, rate, suffix_first):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    n = len(lines)
    if not text or any(m in text for m in fim.MARKERS) or h[2] % 100 >= rate:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < suffix_first:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_match_a_plain_version_and_go_back(spark):
    rng = random.Random(11)
    texts = ["\n".join(words(rng, rng.randint(0, 6)) for _ in range(rng.randint(1, 12))) + rng.choice(["", "\n"]) for _ in range(300)]
    texts += [None, "", "\n", "\n\n\n", "one", "a <P> b\nc", "x<M>", "ends with <", "P>starts so\nand <S", "<", "<P", "ü\n日本\n\U0001f469", "ü" * 5000, "long\n" * 400_000]
    for rate, suffix_first in ((100, 50), (60, 0)):
        rows = fim.with_restored(fim.fill_in_middle(docs_of(spark, texts), 7, rate, suffix_first)).collect()
        assert len(rows) == len(texts)
        for r in rows:
            text = texts[r.doc_id - 1]
            assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_version(r.doc_id, text, 7, rate, suffix_first)
            assert r.restored == (text or "")


def test_long_texts_are_moved_in_steps(monkeypatch):
    import numpy as np
    import pyarrow as pa

    monkeypatch.setattr(fim, "STEP", 7)
    rng = random.Random(12)
    texts = ["".join(rng.choices("ab\n", k=rng.randint(0, 40))) for _ in range(60)]
    h = np.array([[rng.randrange(1 << 32) for _ in range(4)] for _ in texts])
    _, form, _, _, output = fim.arranged(pa.array(texts), h, 90, 50)
    assert fim.restored(output, form).to_pylist() == texts and len(set(form.tolist())) == 3


def test_odd_tables(spark):
    twice = spark.createDataFrame([(None, "a\nb\nc"), (None, "a\nb\nc"), (1, None)], "doc_id long, text string")
    rows = fim.with_restored(fim.fill_in_middle(twice)).where("doc_id is null").collect()
    assert len(rows) == 2 and rows[0] == rows[1] and rows[0].restored == "a\nb\nc"
    clashing = spark.createDataFrame([(1, "a\nb", "x", 2)], "doc_id long, text string, output string, h1 long")
    assert fim.with_restored(fim.fill_in_middle(clashing)).first().restored == "a\nb"
    assert fim.with_restored(fim.fill_in_middle(docs_of(spark, []))).count() == 0
