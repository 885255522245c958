"""Personal-data inspection and masking over the shop's free-text columns.

An item is one text cell: a click message's search query (one per message
id), a document's text or a page's HTML. Findings are computed per item with
array expressions, so the likelihood floor and the per-item cap are array
filters and slices inside the row: no shuffle or window is needed to rank one
item's findings, however many items or findings there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import pii
from shoplake.functions.events import decode
from shoplake.operators.clicks import once_per_id

ITEM_COLUMNS = ["source", "item_key", "text"]
FINDING_COLUMNS = ["source", "item_key", "info_type", "start", "length", "likelihood"]
MAX_FINDINGS_PER_ITEM = 100


def click_query_items(messages: DataFrame) -> DataFrame:
    """Search query strings of click messages that are JSON objects."""
    queries = (decode(messages.select("message_id", "payload"))
               .where(F.col("query").isNotNull())
               .select("message_id", F.col("query").alias("text")))
    return (once_per_id(queries)
            .select(F.lit("click_query").alias("source"),
                    F.col("message_id").cast("string").alias("item_key"), "text"))


def document_items(documents: DataFrame) -> DataFrame:
    return documents.select(F.lit("documents").alias("source"),
                            F.col("doc_id").cast("string").alias("item_key"), "text")


def page_items(pages: DataFrame) -> DataFrame:
    return pages.select(F.lit("pages").alias("source"),
                        F.col("page_id").cast("string").alias("item_key"), F.col("html").alias("text"))


def text_items(messages: DataFrame, documents: DataFrame, pages: DataFrame) -> DataFrame:
    return (click_query_items(messages)
            .unionByName(document_items(documents))
            .unionByName(page_items(pages)))


def _explode(items: DataFrame, found) -> DataFrame:
    return (items.select("source", "item_key", F.explode(found).alias("f"))
            .select("source", "item_key", "f.info_type", "f.start", "f.length", "f.likelihood"))


def inspect(items: DataFrame) -> DataFrame:
    """Every finding of every type and likelihood."""
    return _explode(items, pii.findings(F.col("text")))


def likely(items: DataFrame, floor: str = "LIKELY") -> DataFrame:
    return _explode(items, pii.at_least(pii.findings(F.col("text")), floor))


def capped(items: DataFrame, floor: str = "LIKELY", limit: int = MAX_FINDINGS_PER_ITEM) -> DataFrame:
    """At most ``limit`` findings per item, the first by start then info type."""
    return _explode(items, pii.first_n(pii.at_least(pii.findings(F.col("text")), floor), limit))


def summary(found: DataFrame) -> DataFrame:
    return (found.groupBy("source", "info_type", "likelihood")
            .agg(F.count("*").alias("findings"), F.count_distinct("item_key").alias("items")))


def mask(items: DataFrame) -> DataFrame:
    """Masked text of every item and whether any character changed."""
    masked = pii.with_masked(items, "text", "masked_text")
    return masked.select("source", "item_key", "masked_text",
                         F.coalesce(F.col("masked_text") != F.col("text"), F.lit(False)).alias("changed"))


def masked_search_events(messages: DataFrame) -> DataFrame:
    """Valid search events with personal data in the query masked.

    The raw query never leaves this function: it is masked right after
    decoding and dropped before the de-duplication shuffle, so only masked
    text is ever shuffled or written.
    """
    searches = (decode(messages.select("message_id", "payload"))
                .where(F.col("reason").isNull() & F.col("query").isNotNull())
                .select("message_id", "user_id", "event_time", F.col("query").alias("_raw")))
    masked = pii.with_masked(searches, "_raw", "masked_query")
    return once_per_id(masked.select("message_id", "user_id", "event_time", "masked_query"))
