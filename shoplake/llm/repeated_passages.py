"""Find and remove passages that occur more than once in a corpus.

Passages are measured in bytes or in words, as their ``Measure`` says. A string
of its ``length`` symbols is repeated if it also starts anywhere else, in the
same text or another; a word is one symbol, a hash of its bytes, so white space
between words does not matter. Suffixes of all texts are sorted the column-wise
way: every round puts one more symbol in front of each string of a collection,
which re-sorts the suffixes with one stable pass, gives the next column of the
collection's Burrows-Wheeler transform, and updates the common prefixes of
neighbours. Neighbours that share ``length`` symbols are repeats.

One collection of all texts would need a round per symbol of the longest. So the
texts are cut first: within every ``length`` symbols the string of ``gram`` symbols
with the smallest hash is the anchor, equal strings have equal anchors at the same
place, and only the surroundings of anchors that occur twice are sorted. These
are short, line up on their anchors, and arrive in sorted shuffle files, which
each task reads once from end to end.

Defined results: null and empty texts lose nothing; very long texts are judged
whole; repeated rows are copies of each other and lose every byte that a
repeated string covers, with or without an id; an empty table gives an empty
result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.documents import id_or_made
from shoplake.llm.near_duplicates import ODD, SPACES, mix
from shoplake.llm.storage import cut, stored

LENGTH = 400
WORDS = 51
PIECE = 1 << 20
COLLECTION = 16384
LARGEST_GROUP = 32768


class Measure(NamedTuple):
    """Repeated strings have ``length`` symbols, their anchors ``gram``, a power of two below that."""

    length: int
    gram: int
    symbol: type = np.uint8

    @property
    def reach(self) -> int:
        return self.length - self.gram

    @property
    def size(self) -> int:
        return np.dtype(self.symbol).itemsize

    def symbols(self, data: bytes) -> np.ndarray:
        """The bytes of a text, or the hashes of its words."""
        return np.frombuffer(data, np.uint8) if self.size == 1 else words_of(data)[0]

    def raw(self, text: Column) -> Column:
        """``symbols`` as a binary column."""
        if self.size == 1:
            return F.encode(text, "UTF-8")
        return F.udf(lambda value: self.symbols(_text_bytes(value)).tobytes(), "binary", useArrow=True)(text)

    def part(self, raw: Column, first: Column, count: Column) -> Column:
        """``count`` symbols of ``raw`` from number ``first``, counted from 0."""
        return F.substring(raw, first * self.size + 1, count * self.size)


IN_BYTES = Measure(LENGTH, 64)
IN_WORDS = Measure(WORDS, 16, np.uint64)

RUNS = "doc_id long, first int, starts int, lead int, gram long, whole long"


def _text_bytes(text) -> bytes:
    return (text or "").encode("utf-8", "replace") if not isinstance(text, bytes) else text


def words_of(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, and the place of its first byte."""
    text = np.frombuffer(data, np.uint8)
    space = SPACES[text]
    first = ~space
    first[1:] &= space[:-1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, np.uint64), starts
    place = np.maximum(np.arange(len(text)) - starts[np.maximum(np.cumsum(first) - 1, 0)], 0)
    powers = np.cumprod(np.full(int(place.max()) + 1, ODD), dtype=np.uint64)
    values = np.where(space, np.uint64(0), mix(text.astype(np.uint64) + np.uint64(1)) * powers[place])
    return mix(np.add.reduceat(values, starts)), starts


def anchor_runs(data: np.ndarray, measure: Measure = IN_BYTES) -> tuple[np.ndarray, ...]:
    """Runs of string starts that share an anchor, for a text of at least ``measure.length`` symbols.

    Returns the first start, the number of starts, the anchor's distance from the
    first, and hashes of the anchor and of the whole surroundings.
    """
    code = mix(data.astype(np.uint64) + np.uint64(1))
    # Four blocks of this width cover the whole surroundings, which are shorter than two lengths.
    block = 1 << (measure.length.bit_length() - 1)
    hashes, width = {1: code}, 1
    while width < block:
        code = (code[:-width] * np.uint64(0x9E3779B97F4A7C15)) ^ (code[width:] + (code[width:] >> np.uint64(31)))
        code *= np.uint64(0xD6E8FEB86659FD93)
        code ^= code >> np.uint64(32)
        width *= 2
        hashes[width] = code
    gram = hashes[measure.gram]
    # The place in the low bits makes the leftmost of equal anchors the smallest.
    least = (gram & ~np.uint64((1 << 24) - 1)) | np.arange(len(gram), dtype=np.uint64)
    width, span = 1, measure.reach + 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(least) - (span - width)], least[span - width:])
    anchor = (least & np.uint64((1 << 24) - 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    starts = np.diff(first, append=len(anchor))
    last = first + starts - 1 + measure.length - block
    whole = starts.astype(np.uint64)
    for part in range(4):
        whole = mix(whole + hashes[block][first + (last - first) * part // 3])
    return first, starts, anchor[first] - first, gram[anchor[first]].view(np.int64), whole.view(np.int64)


def _runs(docs: DataFrame, measure: Measure) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                data = measure.symbols(_text_bytes(text.as_py()))
                for at in range(0, len(data) - measure.length + 1, PIECE):
                    first, *others = anchor_runs(data[at:at + PIECE + measure.length - 1], measure)
                    held.append((np.full(len(first), doc_id), (first + at).astype(np.int32), *others))
                    size += len(first)
                if size > 50_000:
                    yield _columns(held)
                    held, size = [], 0
            if held:
                yield _columns(held)

    def _columns(held: list[tuple]) -> pa.RecordBatch:
        doc_id, first, starts, lead, gram, whole = (np.concatenate(c) for c in zip(*held, strict=True))
        return pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (doc_id, first, starts.astype(np.int32), lead.astype(np.int32), gram, whole)],
            names=["doc_id", "first", "starts", "lead", "gram", "whole"])

    return docs.mapInArrow(run, RUNS)


def repeated_starts(strings: list[bytes], leads: np.ndarray, counts: np.ndarray, measure: Measure = IN_BYTES) -> np.ndarray:
    """Which starts of each string begin a repeated one, as rows of flags by column.

    ``strings`` line up so that string ``i`` begins ``leads[i]`` columns before
    column ``measure.reach``; ``counts`` says how often each occurs.
    """
    length, reach = measure.length, measure.reach
    columns_in_all = reach + length
    sizes = np.array([len(s) // measure.size for s in strings])
    begin, end = reach - leads, reach - leads + sizes
    symbols = np.zeros((columns_in_all, len(strings)), measure.symbol)
    flat, owner = np.frombuffer(b"".join(strings), measure.symbol), np.repeat(np.arange(len(strings)), sizes)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    symbols[place + begin[owner], owner] = flat
    found = np.zeros((len(strings), reach + 1), bool)
    columns = np.arange(reach + 1)
    found[(counts[:, None] > 1) & (columns >= begin[:, None]) & (columns <= (end - length)[:, None])] = True
    by_end = np.argsort(-end, kind="stable")
    joined = np.searchsorted(-end[by_end], -np.arange(columns_in_all + 1), side="right")
    order, common, there = np.empty(0, np.int64), np.empty(0, np.int32), 0
    for column in range(columns_in_all - 1, -1, -1):
        # Strings that end here come first, as empty suffixes; those that begin further right are done.
        new = by_end[there:joined[column + 1]]
        there = joined[column + 1]
        if len(new):
            order, common = np.concatenate([new, order]), np.concatenate([np.zeros(len(new) + 1, np.int32), common[1:]])[:len(new) + len(order)]
        stay = np.flatnonzero(begin[order] <= column)
        symbol = symbols[column, order[stay]]
        sorting = np.argsort(symbol, kind="stable")
        moved, symbol = stay[sorting], symbol[sorting]
        fresh = np.zeros(len(moved), np.int32)
        same = np.flatnonzero(symbol[1:] == symbol[:-1]) + 1
        fresh[same] = 1 + _least_between(common, moved[same - 1] + 1, moved[same])
        order, common = order[moved], fresh
        if column <= reach:
            long_enough = np.flatnonzero(common >= length)
            found[order[long_enough], column] = True
            found[order[long_enough - 1], column] = True
    return found


def _least_between(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The smallest of ``values[first..last]`` for each pair of ends."""
    out, gap = values[last], last - first
    if not len(gap) or not gap.any():
        return out
    table, width = values, 1
    while True:
        here = np.flatnonzero((gap + 1 >= width) & (gap + 1 < 2 * width))
        out[here] = np.minimum(table[first[here]], table[last[here] - width + 1])
        if 2 * width > int(gap.max()) + 1:
            return out
        table = np.minimum(table[:-width], table[width:])
        width *= 2


def _sorted_spans(strings: DataFrame, measure: Measure) -> DataFrame:
    """gram, whole and the repeated starts of each string, as pairs (from, to) counted from its begin."""
    def solve(rows: pa.Table) -> pa.RecordBatch:
        leads = rows["lead"].to_numpy()
        found = repeated_starts(rows["data"].to_pylist(), leads, rows["n"].to_numpy(), measure)
        edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        owner, column = np.nonzero(edges)
        column = (column - (measure.reach - leads[owner])).astype(np.int32)
        offsets = np.searchsorted(owner, np.arange(len(leads) + 1)).astype(np.int32)
        spans = pa.ListArray.from_arrays(pa.array(offsets), pa.array(column))
        out = pa.RecordBatch.from_arrays([rows["gram"].combine_chunks(), rows["whole"].combine_chunks(), spans], names=["gram", "whole", "spans"])
        return out.filter(pa.array(np.diff(offsets) > 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= COLLECTION:
                rows = pa.Table.from_batches(held)
                grams = rows["gram"].to_numpy()
                whole_groups = int(np.searchsorted(grams, grams[-1]))
                if whole_groups:
                    yield solve(rows.slice(0, whole_groups).combine_chunks())
                held, size = rows.slice(whole_groups).to_batches(), rows.num_rows - whole_groups
        if size:
            yield solve(pa.Table.from_batches(held).combine_chunks())

    dealt = strings.select("gram", "whole", "n", "lead", "data").repartition("gram").sortWithinPartitions("gram")
    return dealt.mapInArrow(run, "gram long, whole long, spans array<int>")


def _spans(strings: DataFrame, measure: Measure, width: int, largest: int = LARGEST_GROUP) -> DataFrame:
    """``_sorted_spans``, with anchors that too many different strings share dealt out further.

    Their strings are cut into shorter runs of starts. All strings of such a run
    have a longer middle in common than the anchor, and only those with equal
    middles can be repeats of each other. A run of one start is its own middle,
    so no group stays large.
    """
    hot = cut(strings.groupBy("gram").agg(F.count("*").alias("strings")).where(F.col("strings") > largest)
              .select(F.col("gram").alias("hot")))
    if width == 1 or hot.isEmpty():
        return _sorted_spans(strings, measure)
    narrow = max(1, width // 8)
    large = strings.join(hot, F.col("gram") == F.col("hot"))
    begin, starts = measure.reach - F.col("lead"), (F.length("data") / measure.size).cast("int") - (measure.length - 1)
    block = F.explode(F.sequence(F.floor(begin / narrow).cast("int"), F.floor((begin + starts - 1) / narrow).cast("int")))
    parts = large.select("gram", "whole", "n", "data", begin.alias("begin"), (begin + starts).alias("end"), block.alias("block"))
    low, high = F.greatest("begin", F.col("block") * narrow), F.least("end", (F.col("block") + 1) * narrow)
    middle = measure.part(F.col("data"), (F.col("block") + 1) * narrow - F.col("begin") - 1, F.lit(measure.length - narrow + 1))
    parts = cut(parts.select("gram", "whole", "n", (low - F.col("begin")).alias("shift"), (measure.reach - low).alias("part_lead"),
                             measure.part(F.col("data"), low - F.col("begin"), high - low + measure.length - 1).alias("part"),
                             F.xxhash64("gram", "block", middle).alias("part_gram"))
                .withColumn("part_whole", F.xxhash64("part", "part_lead")))
    smaller = parts.groupBy(F.col("part_gram").alias("gram"), F.col("part_whole").alias("whole")).agg(
        F.sum("n").alias("n"), F.first("part_lead").alias("lead"), F.first("part").alias("data"))
    solved = _spans(smaller, measure, narrow, largest).select(F.col("gram").alias("g"), F.col("whole").alias("w"), "spans")
    back = parts.join(solved, (F.col("part_gram") == F.col("g")) & (F.col("part_whole") == F.col("w"))).select(
        "gram", "whole", F.transform("spans", lambda x: x + F.col("shift")).alias("spans"))
    rest = strings.join(hot, F.col("gram") == F.col("hot"), "left_anti")
    return _sorted_spans(rest, measure).union(back)


def repeated_spans(docs: DataFrame, largest_group: int = LARGEST_GROUP, measure: Measure = IN_BYTES) -> DataFrame:
    """span_id (a doc_id) and spans: unordered [from, to) ranges of bytes or words that repeated strings cover.

    Only documents that lose something are listed; those without an id under one made from their text.
    """
    docs = docs.select(id_or_made(F.col("text")).alias("doc_id"), "text")
    runs = stored(_runs(docs, measure))
    # Stored, so that the join below reads plain shuffles on both sides and Spark can split an anchor with very many runs.
    twice = stored(runs.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select(F.col("gram").alias("known")))
    runs = stored(runs.join(twice, F.col("gram") == F.col("known")).drop("known"))
    one_of_each = (runs.groupBy("gram", "whole").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "first", "starts", "lead")).alias("at"))
                   .groupBy(F.col("at.doc_id").alias("owner")).agg(F.collect_list(F.struct("gram", "whole", "n", "at")).alias("parts")))
    part = lambda p: F.struct(p["gram"].alias("gram"), p["whole"].alias("whole"), p["n"].alias("n"), p["at"]["lead"].alias("lead"),
                              measure.part(F.col("raw"), p["at"]["first"], p["at"]["starts"] + measure.length - 1).alias("data"))
    strings = stored(docs.join(one_of_each, F.col("doc_id") == F.col("owner")).select(measure.raw(F.col("text")).alias("raw"), "parts")
                  .select(F.inline(F.transform("parts", part))))
    spans = _spans(strings, measure, measure.reach + 1, largest_group).select(F.col("gram").alias("g"), F.col("whole").alias("w"), "spans")
    pairs = F.transform(F.sequence(F.lit(0), F.size("spans") - 1, F.lit(2)),
                        lambda i: F.struct((F.col("first") + F.get("spans", i)).alias("start"),
                                           (F.col("first") + F.get("spans", i + 1) + (measure.length - 1)).alias("end")))
    return (runs.join(spans, (F.col("gram") == F.col("g")) & (F.col("whole") == F.col("w")))
            .select("doc_id", F.explode(pairs).alias("span")).groupBy(F.col("doc_id").alias("span_id"))
            .agg(F.collect_list("span").alias("spans")))


def _kept(data: bytes, spans) -> tuple[list[bytes], int, int]:
    """What is left of ``data``, the bytes removed and the number of removed runs."""
    if not spans:
        return [data], 0, 0
    parts, at, removed, runs = [], 0, 0, 0
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if start > at or not runs:
            parts.append(data[at:start])
            runs += 1
            removed -= start
        elif end <= at:
            continue
        else:
            removed -= at
        removed += end
        at = end
    return [*parts, data[at:]], removed, runs


def removal_digests(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """n_bytes, n_removed, n_spans and the SHA-256 of the bytes that are left, per document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(batch.column(0), batch.column(1), batch.column(2), strict=True):
                data = _text_bytes(text.as_py())
                parts, removed, n = _kept(data, found.as_py())
                rows.append((doc_id.as_py(), len(data), removed, n, hashlib.sha256(b"".join(parts)).hexdigest()))
            if rows:
                types = [pa.int64()] * 4 + [pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                                 names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    joined = docs.select("doc_id", "text").join(spans, id_or_made(F.col("text")) == F.col("span_id"), "left")
    return joined.select("doc_id", "text", "spans").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def _in_bytes(data: bytes, spans) -> list[dict[str, int]]:
    """Spans of words as spans of bytes, each up to the next word that stays."""
    starts = np.append(words_of(data)[1], len(data))
    return [{"start": int(starts[s["start"]]), "end": int(starts[s["end"]])} for s in spans]


def remaining_text(text: Column, spans: Column, word_spans: Column) -> Column:
    """``text`` without both kinds of spans; characters that a cut leaves incomplete go too."""
    @F.udf("string", useArrow=True)
    def left(value: str | None, found, found_words) -> str | None:
        if not found and not found_words:
            return value
        data = _text_bytes(value)
        return b"".join(_kept(data, [*(found or ()), *_in_bytes(data, found_words or ())])[0]).decode("utf-8", "ignore")

    return left(text, spans, word_spans)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text`` and ``n_chars``, if there, counted anew.

    Passages of ``WORDS`` words go whatever their bytes, and so do those of
    ``LENGTH`` bytes whatever their words, as some languages write without spaces.
    """
    by_bytes, by_words = repeated_spans(docs).alias("s"), repeated_spans(docs, measure=IN_WORDS).alias("w")
    joined = docs.withColumn("__row", id_or_made(F.col("text"))).alias("d")
    joined = (joined.join(by_bytes, F.col("d.__row") == F.col("s.span_id"), "left")
              .join(by_words, F.col("d.__row") == F.col("w.span_id"), "left"))
    text = remaining_text(F.col("d.text"), F.col("s.spans"), F.col("w.spans"))
    out = joined.select(*[(text if c == "text" else F.col(f"d.`{c}`")).alias(c) for c in docs.columns])
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
