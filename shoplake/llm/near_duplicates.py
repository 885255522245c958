"""Group documents whose sets of word shingles are nearly the same.

Each set is summed up in a SetSketch: per register the smallest of exponential
hash times, kept only as a power of ``BASE`` in one byte. Registers agree more
often the more alike two sets are, so documents that agree on a whole band of
registers become candidates. The likelihood of all registers together, given
both set sizes, drops the unlike ones, and the full sets decide about the rest.

Exact copies are put together first, so they cost one sketch. Inside a group of
candidates a search walks from document to document and only compares with
those not reached yet; it links every pair's components without listing pairs.

Defined results: null and empty texts and those without words have an empty set
and are linked with nothing; texts shorter than a shingle are one shingle as a
whole; repeated rows are copies of each other; an empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.components import smallest_reachable
from shoplake.llm.grouping import map_groups
from shoplake.llm.storage import cut

SIMILAR_PERCENT = 80
BANDS, ROWS = 40, 6
REGISTERS = BANDS * ROWS
BASE = 1.1
LOWEST = 30
# Sets this small are only similar to their equals.
SMALL = 3
# Candidates are kept down to this similarity, about four standard errors below the limit.
DOUBTFUL = 0.69

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, words: int) -> np.ndarray:
    """The set of hashed ``words``-word shingles, sorted."""
    data = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
    space = SPACES[data]
    first = ~space
    first[1:] &= space[:-1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, np.uint64)
    data, owner = data[~space], np.cumsum(first)[~space] - 1
    inner = np.flatnonzero(np.diff(owner, prepend=-1))
    place = np.arange(len(data)) - inner[owner]
    powers = np.cumprod(np.full(int(place.max()) + 1, ODD | np.uint64(1)), dtype=np.uint64)
    hashed = mix(np.add.reduceat((data.astype(np.uint64) + np.uint64(1)) * powers[place], inner))
    width = min(words, len(hashed))
    out = np.zeros(len(hashed) - width + 1, np.uint64)
    for k in range(width):
        out = mix(out + hashed[k:len(hashed) - width + 1 + k])
    return np.unique(out)


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """One row of registers per set.

    An element's hash times form a Poisson stream dealt to random registers,
    which gives each register independent exponential times. Streams stop when
    the registers of a set of that size are all but surely filled.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    state = mix(np.concatenate(sets) + np.uint64(1)) if len(sets) else np.empty(0, np.uint64)
    until = ((np.log(REGISTERS) + 8) / np.maximum(sizes, 1))[owner]
    time = np.zeros(len(owner))
    least = np.full(len(sets) * REGISTERS, np.inf)
    while len(state):
        state = mix(state + ODD)
        time = time - np.log(((state >> np.uint64(20)).astype(np.float64) + 0.5) / (1 << 44)) / REGISTERS
        on = time < until
        state, time, owner, until = state[on], time[on], owner[on], until[on]
        np.minimum.at(least, owner * REGISTERS + ((state & np.uint64(0xFFFFF)) % np.uint64(REGISTERS)).astype(np.int64), time)
    power = np.floor(1 - np.log(least) / np.log(BASE)) + LOWEST
    return np.clip(power, 0, 255).astype(np.uint8).reshape(-1, REGISTERS)


def likely_similar(size: int, sizes: np.ndarray, more: np.ndarray, less: np.ndarray, at: float = DOUBTFUL) -> np.ndarray:
    """Whether the most likely similarity of a set with others is ``at`` or higher.

    ``more`` and ``less`` count the registers that are higher and lower in the
    set than in each other one. The likelihood has a single peak, so its slope
    at ``at`` tells on which side the peak lies.
    """
    u = size / (size + sizes)
    v, part, equal = 1 - u, (BASE - 1) / BASE, REGISTERS - more - less
    x, y = np.maximum(u - v * at, 1e-9), np.maximum(v - u * at, 1e-9)
    chance = lambda z: -np.log1p(-z * part) / np.log(BASE)
    slope = lambda z: part / (np.log(BASE) * (1 - z * part))
    rest = np.maximum(1 - chance(x) - chance(y), 1e-9)
    return equal * (v * slope(x) + u * slope(y)) / rest >= more * v * slope(x) / chance(x) + less * u * slope(y) / chance(y)


def _search(n: int, compare) -> tuple[list[int], list[int]]:
    """Links that connect whatever ``compare(row, rows)`` finds alike, directly or in steps."""
    left, out = np.arange(n), ([], [])
    while len(left):
        stack, left = [int(left[0])], left[1:]
        while stack and len(left):
            row = stack.pop()
            alike = compare(row, left)
            found = left[alike]
            out[0].extend([row] * len(found))
            out[1].extend(found.tolist())
            stack.extend(found.tolist())
            left = left[~alike]
    return out


def _link_sketches(table: pa.Table) -> tuple | None:
    ids = table["id"].to_numpy()
    rows = np.frombuffer(b"".join(table["data"].to_pylist()), np.uint8).reshape(len(ids), REGISTERS + 8)
    sizes = rows[:, REGISTERS:].copy().view(np.int64)[:, 0]
    registers = np.ascontiguousarray(rows[:, :REGISTERS])

    def compare(row: int, others: np.ndarray) -> np.ndarray:
        them = registers[others]
        return likely_similar(int(sizes[row]), sizes[others], (registers[row] > them).sum(1), (registers[row] < them).sum(1))

    a, b = _search(len(ids), compare)
    return ids[a], ids[b]


def _link_sets(table: pa.Table) -> tuple | None:
    ids, sets = table["id"].to_numpy(), [np.frombuffer(x, np.uint64) for x in table["data"].to_pylist()]
    sizes = np.array([len(s) for s in sets], np.int64)
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(len(flat) + 1, bool)

    def compare(row: int, others: np.ndarray) -> np.ndarray:
        own = flat[starts[row]:starts[row + 1]]
        marked[own] = True
        fits = (100 * np.minimum(sizes[others], len(own)) >= SIMILAR_PERCENT * np.maximum(sizes[others], len(own)))
        some = others[fits]
        if len(some) > 0.5 * len(sizes):
            shared = np.add.reduceat(marked[flat], starts[:-1], dtype=np.int64)[some]
        else:
            shared = np.array([np.count_nonzero(marked[flat[starts[i]:starts[i + 1]]]) for i in some], np.int64)
        marked[own] = False
        fits[fits] = 100 * shared >= SIMILAR_PERCENT * (sizes[some] + len(own) - shared)
        return fits

    a, b = _search(len(ids), compare)
    return ids[a], ids[b]


def _sketched(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, size, two hashes that name the set, and the registers with the size behind them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                sets = [shingles(t, words) for t in part.column(1).to_pylist()]
                sizes = np.array([len(s) for s in sets], np.int64)
                names = [[int(mix(s ^ np.uint64(salt)).sum(dtype=np.uint64).view(np.int64)) if len(s) else 0 for s in sets]
                         for salt in (0x5851F42D4C957F2D, 0x14057B7EF767814F)]
                large = np.flatnonzero(sizes > SMALL)
                registers = iter(sketch([sets[i] for i in large]))
                data = [next(registers).tobytes() + np.int64(n).tobytes() if n > SMALL else None for n in sizes]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes), *map(pa.array, names), pa.array(data, pa.binary())],
                                                 names=["doc_id", "size", "name1", "name2", "data"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, size long, name1 long, name2 long, data binary")


def _sets_of(texts: DataFrame, words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                data = [shingles(t, words).tobytes() for t in part.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(data, pa.binary())], names=["key", "id", "data"])

    return texts.select("key", "id", "text").mapInArrow(run, "key long, id long, data binary")


def near_duplicate_groups(docs: DataFrame, words: int = 5) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document.

    Documents are linked when their shared shingles are at least
    ``SIMILAR_PERCENT`` percent of their union; ``component_id`` is the smallest
    doc_id that links lead to, and that document is the one kept.
    """
    sketched = cut(_sketched(docs, words))
    classes = (sketched.where("size > 0").groupBy("name1", "name2")
               .agg(F.min("doc_id").alias("first_id"), F.first("data").alias("data")))
    classes = cut(classes)
    bands = F.array(*[F.xxhash64(F.lit(b), F.substring("data", 1 + b * ROWS, ROWS)) for b in range(BANDS)])
    sorted_in = classes.where("data is not null").select("first_id", F.explode(bands).alias("band"))
    shared = sorted_in.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select(F.col("band").alias("shared"))
    members = sorted_in.join(shared, F.col("band") == F.col("shared")).select("band", F.col("first_id").alias("member"))
    members = members.join(classes.select("first_id", "data"), F.col("member") == F.col("first_id"))
    candidates = map_groups(cut(members.select(F.col("band").alias("key"), F.col("member").alias("id"), "data")),
                            _link_sketches, "a long, b long")
    grouped = cut(smallest_reachable(candidates))
    texts = (docs.select(F.col("doc_id").cast("long").alias("text_id"), "text")
             .join(grouped, F.col("text_id") == F.col("id")).select(F.col("component").alias("key"), "id", "text"))
    links = map_groups(cut(_sets_of(texts, words)), _link_sets, "a long, b long")
    found = smallest_reachable(links)
    named = (classes.select(F.col("name1").alias("n1"), F.col("name2").alias("n2"), "first_id")
             .join(found, F.col("first_id") == F.col("id"), "left")
             .select("n1", "n2", F.coalesce("component", "first_id").alias("component")))
    joined = sketched.select("doc_id", "size", "name1", "name2").join(
        named, (F.col("name1") == F.col("n1")) & (F.col("name2") == F.col("n2")) & (F.col("size") > 0), "left")
    component = F.coalesce("component", "doc_id")
    return joined.select("doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"),
                         (F.col("doc_id") == component).alias("kept"))
