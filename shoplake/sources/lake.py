"""Where a lake keeps its tables, under one work folder.

Layout::

    raw/transactions/batch_date=.../                 landed files
    silver/fact_transactions/                        merged fact table, made of loads
    silver/realtime_user_activity/                   activity counts of jobs and streams, made of loads
    silver/quarantine/                               rejected landed rows
    silver/churn_predictions/                        latest scores
    gold/features/                                   features of the run
    models/churn/                                    stored model
    metrics/churn/as_of=.../                         evaluation metrics by run date
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.sources import schemas as S
from shoplake.sources import tables as io
from shoplake.sources.loads import LoadTable

START = "start"


class Lake:
    """Paths and tables of one lake."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.fact = f"{self.root}/silver/fact_transactions"
        self.quarantine = f"{self.root}/silver/quarantine"
        self.predictions = f"{self.root}/silver/churn_predictions"
        self.activity = f"{self.root}/silver/realtime_user_activity"
        self.bronze = f"{self.root}/raw/transactions"
        self.features = f"{self.root}/gold/features"
        self.daily_totals = f"{self.root}/gold/user_daily_totals"
        self.model = f"{self.root}/models/churn"
        self.metrics = f"{self.root}/metrics/churn"
        self.metrics_history = f"{self.root}/metrics/churn_history"
        self.forecast_model = f"{self.root}/models/churn_forecast"
        self.published = f"{self.root}/outbox/click_events"
        self.click_rejects = f"{self.root}/silver/click_rejects"
        self.click_events = f"{self.root}/silver/click_events"
        self.runs = f"{self.root}/runs"

    def fact_table(self, spark: SparkSession) -> LoadTable:
        return LoadTable(spark, self.fact, S.STORED_FACT, "transaction_date", io.clustered_for_fact)

    def activity_table(self, spark: SparkSession) -> LoadTable:
        return LoadTable(spark, self.activity, S.ACTIVITY_SINK, "processed_date")

    def read_fact(self, spark: SparkSession) -> DataFrame:
        return self.fact_table(spark).read().select(*S.FACT_COLUMNS)


def seed_fact(spark: SparkSession, tables_dir: str, lake: Lake) -> None:
    """Let the lake's fact table start with the stored one, which stays in place."""
    lake.fact_table(spark).adopt(START, io.table_path(tables_dir, "fact_transactions"))


def seed_activity(spark: SparkSession, tables_dir: str, lake: Lake) -> None:
    """Let the lake's activity table start with the stored counts, which have no window bounds and stay in place."""
    lake.activity_table(spark).adopt(START, io.table_path(tables_dir, "user_activity"))
