"""Readers and writers of the shop's tables.

Every reader applies a declared schema instead of inferring one, so a new
file with a drifting type fails loudly rather than changing a column's type.
Writers keep the layouts the downstream jobs rely on: bronze grouped by
landing day, silver facts partitioned by transaction date and clustered by
merchant then user, predictions replaced as one snapshot.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.sources import schemas as S

LANDING_PATTERN = "*.parquet"


def table_path(root: str, name: str) -> str:
    """Location of one table stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(root, name))


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on whatever file system it names."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def quarantine(rejected: DataFrame, path: str) -> None:
    """Append rejected rows to ``path``, except those that an earlier run has put there.

    Rows are compared whole, nulls equal, by a digest. Copies within
    ``rejected`` are all kept.
    """
    spark = rejected.sparkSession

    def key(df: DataFrame) -> DataFrame:
        return df.withColumn("row_key", F.sha2(F.to_json(F.struct(*rejected.columns)), 256))

    if exists(spark, path):
        known = key(spark.read.schema(rejected.schema).parquet(path)).select("row_key").distinct()
        rejected = key(rejected).join(known, "row_key", "left_anti").drop("row_key")
    rejected.write.mode("append").parquet(path)


def read_click_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "click_messages", S.CLICK_MESSAGES)


def read_message_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                        files_per_trigger: int | None = None) -> DataFrame:
    """Click messages arriving as files in ``path``, as a streaming DataFrame.

    Files are taken oldest first. Any source with the same three columns (a
    Kafka topic's key, timestamp and value, renamed) feeds the same jobs.
    """
    reader = spark.readStream.schema(S.CLICK_MESSAGES).format(fmt)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(path)


def publish_events(encoded: DataFrame, path: str) -> None:
    """Write encoded messages (``message_id``, JSON ``value``) to a message outbox folder."""
    encoded.select("message_id", "value").write.mode("overwrite").json(path)


def read_user_activity(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_activity", S.USER_ACTIVITY)


def read_bucket_objects(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bucket_objects", S.BUCKET_OBJECTS)


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents", S.DOCUMENTS)


def read_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pages", S.PAGES)


def read_bronze(spark: SparkSession, path: str, pattern: str = LANDING_PATTERN) -> DataFrame:
    """Every landed transaction file under ``path`` whose name matches ``pattern``.

    Files are read in place with the declared bronze schema. ``pathGlobFilter``
    checks file names only, so it also reaches files inside ``batch_date=``
    folders written by :func:`land_bronze`, whose folder names fill
    ``batch_date`` by partition discovery.
    """
    return (spark.read.schema(S.BRONZE_TRANSACTIONS)
            .option("pathGlobFilter", pattern)
            .parquet(path)
            .select(*S.BRONZE_COLUMNS))


def read_bronze_table(spark: SparkSession, root: str) -> DataFrame:
    return read_bronze(spark, table_path(root, "bronze_transactions"))


def read_fact(spark: SparkSession, path: str, start, end=None) -> DataFrame:
    """Scan the fact table between ``start`` and ``end`` (inclusive dates).

    A start date is required: the table is meant to be read by date range, and
    on the partitioned layout the bound prunes whole day folders.
    """
    if start is None:
        raise ValueError("read_fact needs a start date; the fact table is read by date range")
    df = spark.read.schema(S.FACT_TRANSACTIONS).parquet(path).select(*S.FACT_COLUMNS)
    cond = F.col("transaction_date") >= F.lit(start).cast("date")
    if end is not None:
        cond = cond & (F.col("transaction_date") <= F.lit(end).cast("date"))
    return df.where(cond)


def read_fact_all(spark: SparkSession, path: str) -> DataFrame:
    """The whole fact table, for jobs that must match ids across all days."""
    return spark.read.schema(S.FACT_TRANSACTIONS).parquet(path).select(*S.FACT_COLUMNS)


def read_fact_table(spark: SparkSession, root: str) -> DataFrame:
    return read_fact_all(spark, table_path(root, "fact_transactions"))


def clustered_for_fact(df: DataFrame) -> DataFrame:
    """Range-partition on (date, merchant, user) and sort within partitions.

    A range shuffle splits a heavy day or merchant over several tasks instead
    of sending it to one, and every file it writes holds one sorted run, so
    readers skip row groups by merchant and user. The transaction id ends the
    key only so that even one very busy (day, merchant, user) can be split.
    """
    keys = ["transaction_date", "merchant_id", "user_id", "transaction_id"]
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def land_bronze(df: DataFrame, path: str) -> None:
    """Write bronze rows grouped by landing day, replacing only the days written.

    A range shuffle on (day, file, id) keeps each landed file's rows together
    while still splitting a file that holds a large share of the rows.
    """
    (df.select(*S.BRONZE_COLUMNS)
     .repartitionByRange("batch_date", "source_file", "transaction_id")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_date")
     .parquet(path))


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Read back a folder written by :func:`land_bronze` in bronze column order."""
    return spark.read.schema(S.BRONZE_TRANSACTIONS).parquet(path).select(*S.BRONZE_COLUMNS)


def write_predictions(scored: DataFrame, path: str, now: Column | None = None) -> None:
    """Replace the predictions table with this run's scores and one timestamp."""
    stamp = now if now is not None else F.current_timestamp()
    (scored.select("user_id", "predicted_is_churned", "churn_probability")
     .withColumn("prediction_timestamp", stamp.cast("timestamp"))
     .write.mode("overwrite").parquet(path))


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(S.PREDICTIONS).parquet(path)


def as_date(value) -> date:
    """Accept a ``date`` or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, date):
        return value
    return date.fromisoformat(str(value))
