"""Turn raw documents into training tokens, stage by stage.

Toxic documents go, one document of each group of near copies stays, passages
that repeat across the rest are cut out, sources are mixed to their target
weights, and the mix is encoded as BPE tokens. Each stage gets everything that
the one before it kept.

Defined results: null and empty texts are scored like any other, are copies of
nothing and have no passages or words, so the mix takes them as often as their
source asks for and they end as no tokens. Very long texts pass whole. Repeated
rows become one; rows that share an id with other content count as one document
too. Sources may be null, further columns are carried along whatever their
names, and an empty table ends as an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import queries, repeated_passages, source_mix, token_automaton, toxicity
from shoplake.llm.documents import one_row_each, with_ids
from shoplake.llm.near_duplicates import near_duplicate_groups
from shoplake.llm.storage import stored
from shoplake.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, does not reject."""
    score = toxicity.toxic_score(queries.toxicity_model(spark, sf_dir), F.col("text"), docs)
    return docs.where(score < queries.TOXIC)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, in one row.

    Documents without an id get one made from their content, which all later
    stages use.
    """
    docs = stored(one_row_each(with_ids(docs)))
    kept = near_duplicate_groups(docs).where("kept").select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, docs["doc_id"] == kept["kept_id"], "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, their texts without passages of over 50 words, or of 400 bytes, that occur more than once."""
    return repeated_passages.without_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return source_mix.mixed_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id and BPE token ids of each document."""
    return token_automaton.encoded(docs, queries.tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the folder's documents, each stored in the shared folder before the next."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
