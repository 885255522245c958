"""The operators applied to whole tables: functions of the session and the tables' folder."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import fill_in_middle, licenses, quality_rules, repeated_lines, repeated_passages, source_mix, token_automaton, toxicity, url_filter, warc, whitening
from shoplake.llm.near_duplicates import near_duplicate_groups
from shoplake.llm.nearest_vectors import nearest_vectors
from shoplake.session import run_dir

TOXIC = 0.7


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(doc_id) -> F.Column:
    """A third of the documents, never used for training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def toxicity_model(spark: SparkSession, tables_dir: str):
    """The classifier trained on the labelled documents that are not held out."""
    labels = _table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    return toxicity.fit(_table(spark, tables_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and prediction of every document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         toxicity.toxic_score(toxicity_model(spark, tables_dir), F.col("text"), docs).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality_rules.judge_quality(_table(spark, tables_dir, "documents"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix of sources takes of every document."""
    return source_mix.sample_mix(_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's address."""
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known licences in every document."""
    return licenses.find_licenses(_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as read back from the WARC archives that it was written to."""
    # With its scheme, since archives are written past Spark, which would add the cluster's default one.
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(run_dir(spark, "warc"))
    store = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folder = re.sub(r"^file:/+", "file:///", store.makeQualified(place).toString())
    manifest = warc.write_archives(_table(spark, tables_dir, "pages"), folder)
    return warc.read_archives(manifest, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    return token_automaton.round_trip_digests(_table(spark, tables_dir, "documents"), tokenizer_file())


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to, by two-word shingles."""
    return near_duplicate_groups(_table(spark, tables_dir, "documents"), words=2)


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every vector whose id is divisible by 20."""
    vectors = _table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses when repeated 400-byte passages are removed."""
    docs = _table(spark, tables_dir, "documents")
    return repeated_passages.removal_digests(docs, repeated_passages.repeated_spans(docs))


def middle_filling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document arranged for fill-in-the-middle training, with digests of that and of the text rebuilt from it."""
    arranged = fill_in_middle.fill_in_middle(_table(spark, tables_dir, "documents"), seed=7, rate=100, suffix_first=50)
    return fill_in_middle.with_restored(arranged).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable vector's coordinates on the first 32 whitened components."""
    return whitening.whiten(_table(spark, tables_dir, "embeddings"))


def line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses when lines found in ten documents or more are dropped."""
    docs = _table(spark, tables_dir, "documents")
    index = repeated_lines.LineIndex(spark, run_dir(spark, "corpus-lines"), least_docs=10, least_chars=1)
    index.add(docs, update=0)
    return index.clean(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
