"""Churn model: class weights, boosted-tree training, evaluation and scoring.

Training rows are the feature view, one per user. ``user_id`` is a row key
and never a model input. The default inputs include days_since_last_order,
which fixes the label by construction (churned means more than 15 idle
days), so the default model is near perfect by leakage;
:data:`BEHAVIOUR_FEATURES` leaves it out to learn what behaviour alone
predicts.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.operators.features import class_weights

LABEL = "is_churned"
ALL_FEATURES = ["total_orders_last_30d", "total_spend_amount", "avg_session_duration_seconds",
                "days_since_last_order"]
BEHAVIOUR_FEATURES = ALL_FEATURES[:3]
MAX_ROUNDS = 20
SEED = 20260201
THRESHOLD = 0.5
HOLDOUT_BUCKETS = 5
# Log loss clips probabilities away from 0 and 1 by this much.
EPSILON = 1e-15

METRICS_SCHEMA = T.StructType([
    T.StructField("precision", T.DoubleType()),
    T.StructField("recall", T.DoubleType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("f1", T.DoubleType()),
    T.StructField("log_loss", T.DoubleType()),
    T.StructField("roc_auc", T.DoubleType()),
    T.StructField("eval_rows", T.LongType()),
    T.StructField("used_all_rows", T.BooleanType()),
])


class OneClassError(ValueError):
    """Raised when training rows hold a single label value."""


def model_inputs(training: DataFrame, features=ALL_FEATURES) -> DataFrame:
    """Cast inputs to double; a null spend counts as 0."""
    cols = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features]
    return training.select("user_id", *cols, F.col(LABEL).cast("double").alias(LABEL))


def with_class_weights(rows: DataFrame, label: str = LABEL) -> DataFrame:
    """Add ``weight`` = rows / (2 * rows of the row's class).

    The per-class counts are two rows at most, so joining them back is a
    broadcast of a frame whose size is bounded by the number of labels.
    """
    weights = class_weights(rows, label).collect()
    if len(weights) < 2:
        raise OneClassError(f"training rows hold only one {label} value; a classifier needs both")
    table = rows.sparkSession.createDataFrame([(float(w[label]), float(w["weight"])) for w in weights],
                                              f"{label} double, weight double")
    return rows.join(F.broadcast(table), label)


def fit(training: DataFrame, features=ALL_FEATURES, max_rounds: int = MAX_ROUNDS,
        seed: int = SEED) -> PipelineModel:
    """Fit the class-weighted boosted-tree classifier on feature rows."""
    rows = with_class_weights(model_inputs(training, features))
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(labelCol=LABEL, featuresCol="features", weightCol="weight",
                        maxIter=max_rounds, maxBins=64, seed=seed)
    return Pipeline(stages=[assembler, gbt]).fit(rows)


def save(model: PipelineModel, path: str) -> None:
    """Replace the stored model."""
    model.write().overwrite().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def score(model: PipelineModel, rows: DataFrame, features=ALL_FEATURES) -> DataFrame:
    """Probability of label 1 and the predicted label at :data:`THRESHOLD`.

    The probability vector is indexed by label value, so element 1 belongs to
    label 1 whatever order the classes were seen in.
    """
    keep = [c for c in rows.columns if c not in features]
    inputs = rows.select(*keep, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features])
    return (model.transform(inputs)
            .select(*keep, vector_to_array("probability")[1].alias("churn_probability"))
            .withColumn("predicted_is_churned",
                        (F.col("churn_probability") >= F.lit(THRESHOLD)).cast("long")))


def holdout_flag(user_col: str = "user_id", buckets: int = HOLDOUT_BUCKETS):
    """True for the fixed fifth of users held out for evaluation."""
    return F.pmod(F.xxhash64(F.col(user_col)), F.lit(buckets)) == 0


def split(training: DataFrame) -> tuple[DataFrame, DataFrame, bool]:
    """Train and evaluation rows; all rows for both when a side lacks a label value."""
    flagged = training.withColumn("_holdout", holdout_flag())
    sides = flagged.groupBy("_holdout").agg(F.count_distinct(LABEL).alias("labels")).collect()
    labels = {r["_holdout"]: r["labels"] for r in sides}
    if labels.get(True, 0) >= 2 and labels.get(False, 0) >= 2:
        return (flagged.where(~F.col("_holdout")).drop("_holdout"),
                flagged.where(F.col("_holdout")).drop("_holdout"), False)
    return training, training, True


def metrics(spark: SparkSession, scored: DataFrame, used_all_rows: bool) -> DataFrame:
    """Threshold metrics, log loss and ROC AUC of scored rows with labels.

    Counts come from one aggregation. ROC AUC uses MLlib's exact evaluator
    (``numBins=0``), which sorts scores in a distributed way and treats tied
    scores as one point, so a tie between classes counts as one half.
    """
    p = F.col("churn_probability")
    y = F.col(LABEL).cast("double")
    pred = F.col("predicted_is_churned")
    p_true = F.when(y == 1.0, p).otherwise(1.0 - p)
    clipped = F.least(F.greatest(p_true, F.lit(EPSILON)), F.lit(1.0 - EPSILON))
    agg = scored.agg(
        F.sum(((pred == 1) & (y == 1.0)).cast("long")).alias("tp"),
        F.sum(((pred == 1) & (y == 0.0)).cast("long")).alias("fp"),
        F.sum(((pred == 0) & (y == 1.0)).cast("long")).alias("fn"),
        F.sum(((pred == 0) & (y == 0.0)).cast("long")).alias("tn"),
        F.avg(-F.log(clipped)).alias("log_loss"),
        F.count("*").alias("rows"),
    ).first()
    tp, fp, fn, tn = (agg[k] or 0 for k in ("tp", "fp", "fn", "tn"))
    rows = agg["rows"] or 0

    def ratio(a, b):
        return float(a) / b if b else 0.0

    precision, recall = ratio(tp, tp + fp), ratio(tp, tp + fn)
    f1 = ratio(2 * precision * recall, precision + recall)
    positives, negatives = tp + fn, fp + tn
    if positives and negatives:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol=LABEL,
                                                  metricName="areaUnderROC", numBins=0)
        auc = float(evaluator.evaluate(scored.withColumn(LABEL, y)))
    else:
        auc = 0.0
    row = (precision, recall, ratio(tp + tn, rows), f1, float(agg["log_loss"] or 0.0), auc, int(rows),
           bool(used_all_rows))
    return spark.createDataFrame([row], METRICS_SCHEMA)


def evaluate(spark: SparkSession, training: DataFrame, features=ALL_FEATURES,
             max_rounds: int = MAX_ROUNDS, seed: int = SEED) -> DataFrame:
    """Train on four fifths of users and report metrics on the held-out fifth."""
    train_rows, eval_rows, used_all = split(training)
    model = fit(train_rows, features, max_rounds, seed)
    return metrics(spark, score(model, eval_rows, features), used_all)
