"""Keep or drop documents by a table of text-statistics thresholds.

``RULES`` names a ratio of counts and the range it must lie in. The table is
compiled into Spark expressions, so one projection over the documents scores
every rule; no row leaves the JVM and nothing is shuffled.

Defined results: a null text counts as empty; a document without words has
all counts 0 and fails the base rule; repeated rows are judged one by one;
an empty table gives an empty result. Only the id and the text are read, so
other columns of the input, whatever their names, do not matter.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Frequent function words of English, German, Spanish and French.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "is", "that", "for", "with", "as", "was", "on", "are", "be", "this", "by", "an",
    "der", "die", "das", "und", "ist", "von", "den", "zu", "mit", "im", "ein", "eine", "nicht", "auf",
    "el", "la", "los", "las", "de", "que", "y", "en", "un", "una", "por", "con", "para", "se", "del",
    "le", "les", "des", "et", "est", "une", "du", "dans", "pour", "qui", "sur", "au", "pas",
]


class Rule(NamedTuple):
    """``count / per`` must lie in [least, most]; documents where ``per`` is 0 pass."""

    count: str
    per: str
    least: float
    most: float


RULES = (
    Rule("word_chars", "n_words", 2.0, 15.0),
    Rule("n_symbols", "n_words", 0.0, 0.2),
    Rule("n_stop_words", "n_words", 0.02, 1.0),
    Rule("n_dup_lines", "n_lines", 0.0, 0.3),
)


def let(value: Column, body) -> Column:
    """``body`` of ``value``, with ``value`` evaluated once per row."""
    return F.element_at(F.transform(F.array(value), body), 1)


def split_words(text: Column) -> Column:
    """The words of ``text``: longest runs without ASCII white space."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def _without(text: Column, chars: str) -> Column:
    return F.translate(text, chars, "")


def _covered_words(windows: Column) -> Column:
    """Words inside windows whose hash occurs at least twice."""
    numbered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(s: Column) -> Column:
        return F.filter(s, lambda a, i: ((i > 0) & (F.get(s, i - 1)["h"] == a["h"]))
                        | ((i < F.size(s) - 1) & (F.get(s, i + 1)["h"] == a["h"])))

    positions = F.sort_array(F.transform(let(numbered, starts), lambda a: a["i"]))
    state = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
    return F.aggregate(positions, state,
                       lambda acc, p: F.struct((acc["n"] + WINDOW - F.greatest(F.lit(0), acc["end"] - p)).alias("n"),
                                               (p + WINDOW).alias("end")),
                       lambda acc: acc["n"])


def _repeated_words(words: Column) -> Column:
    """Words in ``WINDOW``-word windows found twice or more, the first one included."""
    def hashes(h: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(h) - WINDOW),
                           lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]))

    windows = let(F.transform(words, lambda w: F.xxhash64(w)), hashes)
    counted = let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long"))
                   .otherwise(_covered_words(w)))
    return F.when(F.size(words) <= WINDOW, F.lit(0).cast("long")).otherwise(counted)


def text_signals(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the counts that the rules use."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), split_words(text).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda x: _without(x, WHITE_SPACE) != "")
    stop_words = F.size(F.filter("words", lambda w: w.isin(STOP_WORDS)))
    counts = base.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(_without(F.col("text"), WHITE_SPACE)).cast("long").alias("word_chars"),
        (F.length("text") - F.length(_without(F.col("text"), SYMBOLS))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct"))).alias("lines"),
        _repeated_words(F.col("words")).alias("n_repeat_words"), stop_words.cast("long").alias("n_stop_words"))
    return counts.select("doc_id", "n_words", "word_chars", "n_symbols",
                         (F.col("lines.n") - F.col("lines.distinct")).cast("long").alias("n_dup_lines"),
                         "n_repeat_words", "n_stop_words", F.col("lines.n").cast("long").alias("n_lines"))


def passes(rules: tuple[Rule, ...]) -> Column:
    """All of ``rules`` as one condition on the columns of ``text_signals``."""
    condition = F.lit(True)
    for r in rules:
        count, per = F.col(r.count), F.col(r.per)
        condition = condition & ((per == 0) | ((count >= per * r.least) & (count <= per * r.most)))
    return condition


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Counts, the base rule's verdict and whether the document is kept.

    The base rule fails documents under ``MIN_WORDS`` words and those with more
    than ``MAX_REPEATED_PERCENT`` percent of their words in repeated windows.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return text_signals(docs, id_col, text_col).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & passes(rules)).alias("kept"), "n_stop_words", "n_lines")
