"""Stages of the corpus pipeline together, on rows made up here."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from shoplake.llm import queries, source_mix, toxicity
from tests.llm.test_operators import DOCS, words


def test_a_repeated_row_stays_once_with_its_text(spark):
    rng = random.Random(4)
    a, b = words(rng, 120), words(rng, 120)
    docs = spark.createDataFrame([(1, a, "en", "x", len(a)), (1, a, "en", "x", len(a)), (2, b, "en", "x", len(b))], DOCS)
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    left = corpus_pipeline.cut_repeated_passages(spark, kept, "")
    assert sorted((r.doc_id, r.text) for r in left.collect()) == [(1, a), (2, b)]


def test_documents_without_an_id_stay(spark):
    rng = random.Random(6)
    a, b, c = (words(rng, 120) for _ in range(3))
    docs = spark.createDataFrame([(i, t, "en", "x", len(t)) for i, t in ((None, a), (None, b), (3, c), (None, c))], DOCS)
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    left = corpus_pipeline.cut_repeated_passages(spark, kept, "").collect()
    assert {r.text: r.doc_id for r in left}.keys() == {a, b, c} and len({r.doc_id for r in left}) == 3
    assert next(r.doc_id for r in left if r.text == c) == 3
    assert {r.text for r in source_mix.mixed_documents(docs).collect()} == {a, b, c}


def test_maps_and_clashing_names_pass_all_stages(spark):
    rng = random.Random(8)
    rows = [(i if i else None, words(rng, 120), "en", rng.choice("xy"), 0, {"k": i}, i, "n") for i in range(12)] * 2
    docs = spark.createDataFrame(rows, f"{DOCS}, extra map<string,int>, component_id int, spans string")
    for stage in (corpus_pipeline.keep_one_of_near_copies, corpus_pipeline.cut_repeated_passages, corpus_pipeline.mix_sources):
        docs = stage(spark, docs, "")
        assert docs.columns[-3:] == ["extra", "component_id", "spans"]
    assert {r.component_id for r in docs.collect()} <= set(range(12)) and all(r.extra == {"k": r.component_id} for r in docs.collect())


def test_toxic_texts_go_and_the_rest_ends_as_tokens(spark, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    # Insults are made up for the test.
    rng = random.Random(9)
    toxic = [i % 3 == 0 for i in range(240)]
    texts = [words(rng, 60) + (" you idiot moron idiot moron" if bad else "") for bad in toxic]
    rows = [(i, t, "en", rng.choice(["x", "y", None]), len(t)) for i, t in enumerate(texts)]
    rows += [(240, rows[1][1], "en", "x", 0), (241, None, "en", "x", 0), (242, "", "en", None, 0)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(bad)) for i, bad in enumerate(toxic)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = {r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect()}
    clean = {i for i, bad in enumerate(toxic) if not bad} | {240, 241, 242}
    scores = toxicity.score(*queries.toxicity_model(spark, str(tmp_path)), [r[1] for r in rows])
    assert kept == {r[0] for r, score in zip(rows, scores, strict=True) if score < queries.TOXIC}
    assert len(kept & clean) >= .98 * len(clean) and len(kept - clean) <= .1 * sum(toxic) and {241, 242} <= kept

    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    done = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert done and {r.doc_id for r in done} <= kept - {240}
    assert all(r.ids == library.encode(rows[r.doc_id][1] or "", add_special_tokens=False).ids for r in done)


def test_an_empty_table_passes_all_stages(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
