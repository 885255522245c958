"""Churn model: metrics on fixed scores, one-class training, save and reload."""

from __future__ import annotations

import math
import tempfile

import pytest

from shoplake.operators import churn, features
from shoplake.plans import jobs
from shoplake.sources import tables as io
from tests.conftest import tables_dir


def test_metrics_on_fixed_scores(spark):
    scores = [(1, 0.9), (1, 0.6), (1, 0.4), (0, 0.6), (0, 0.7), (0, 0.2), (0, 0.1), (0, 0.3)]
    df = spark.createDataFrame([(f"u{i}", y, p, int(p >= 0.5)) for i, (y, p) in enumerate(scores)],
                               "user_id string, is_churned long, churn_probability double, predicted_is_churned long")
    m = churn.metrics(spark, df, False).first()
    assert m.precision == pytest.approx(1 / 2)
    assert m.recall == pytest.approx(2 / 3)
    assert m.accuracy == pytest.approx(5 / 8)
    assert m.f1 == pytest.approx(4 / 7)
    want_loss = -sum(math.log(p if y else 1 - p) for y, p in scores) / len(scores)
    assert m.log_loss == pytest.approx(want_loss)
    assert m.roc_auc == pytest.approx(23 / 30)
    assert m.eval_rows == 8


def test_one_class_training_fails(spark):
    df = spark.createDataFrame([("u1", 1, 1, 1, 1, 0), ("u2", 2, 2, 2, 2, 0)],
                               "user_id string, total_orders_last_30d long, total_spend_amount long, "
                               "avg_session_duration_seconds long, days_since_last_order long, is_churned long")
    with pytest.raises(churn.OneClassError):
        churn.fit(df)


def test_train_save_reload_scores_same(spark):
    root = tables_dir("sf0.01")
    f = features.user_features(io.read_fact_table(spark, root), io.read_user_activity(spark, root), "2026-02-01")
    model = churn.fit(f)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/model"
    churn.save(model, path)
    a = {r.user_id: r.churn_probability for r in churn.score(model, f).collect()}
    b = {r.user_id: r.churn_probability for r in churn.score(churn.load(path), f).collect()}
    assert a == b
    rows = churn.score(model, f).collect()
    assert all(0.0 <= r.churn_probability <= 1.0 for r in rows)
    accuracy = sum(r.predicted_is_churned == r.is_churned for r in rows) / len(rows)
    assert accuracy >= 0.95


def test_scoring_keeps_only_active_users(spark):
    root = tables_dir("sf0.01")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    scored = jobs.score_active_users(spark, root, work_dir=work, now="2026-02-01 06:00:00")
    active = {r.user_id for r in features.active_users(features.user_features(
        io.read_fact_table(spark, root), io.read_user_activity(spark, root), "2026-02-01")).collect()}
    rows = scored.collect()
    assert {r.user_id for r in rows} == active
    assert len({r.prediction_timestamp for r in rows}) == 1
    assert all(r.predicted_is_churned == int(r.churn_probability >= 0.5) for r in rows)


def test_evaluation_metrics_in_range(spark):
    m = jobs.evaluate_churn_model(spark, tables_dir("sf0.01"), work_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp")).first()
    for v in (m.precision, m.recall, m.accuracy, m.f1, m.roc_auc):
        assert 0.0 <= v <= 1.0
    assert m.log_loss >= 0 and m.eval_rows > 0
