"""Rearrange texts for fill-in-the-middle training, and restore them.

A text is cut between lines into prefix, middle and suffix, which are written
in another order with a marker before each. All texts of a batch lie in one
buffer of bytes. A difference array holds, at the start of every part, by how
much its shift to the output differs from that of the part before; its running
sum is the shift of every byte, and one numpy scatter builds all outputs. The
inverse gather reads the parts back by the markers' places in the output alone.

Cuts and forms follow from a hash of seed and document id, so a rerun gives the
same output.

Defined results: a null or empty text, or one that contains a marker, is left
as it is (form ``plain``); repeated rows get equal results; documents without
an id are cut as if their id were the empty text; very long texts are moved in
steps of ``STEP`` bytes, so only input and output are held whole; an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.texts import slices, text_buffer

MARKERS = ("<P>", "<S>", "<M>")
FORMS = ("plain", "psm", "spm")
# Output order of prefix (0), middle (1) and suffix (2), and the markers before them.
ORDERS = {1: ((0, 2, 1), MARKERS), 2: ((2, 0, 1), (MARKERS[1], MARKERS[0], MARKERS[2]))}
STEP = 1 << 20
WIDTH = 3
ARRANGED = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def draws(seed: int, doc_id: Column, count: int = 4) -> list[Column]:
    """Unsigned 32-bit numbers that depend on seed and id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(count)]


def moved(source: np.ndarray, starts: np.ndarray, ends: np.ndarray, shifts: np.ndarray, out: np.ndarray, back: bool = False) -> None:
    """Scatter the bytes of each part to ``out`` by its shift, or gather them back from there.

    Parts are ascending and do not overlap; empty ones don't matter.
    """
    filled = ends > starts
    starts, ends, shifts = starts[filled], ends[filled], shifts[filled]
    if not len(starts):
        return
    differences = np.diff(shifts, prepend=0)
    for at in range(int(starts[0]), int(ends[-1]), STEP):
        until = min(at + STEP, int(ends[-1]))
        first, last = np.searchsorted(starts, [at, until])
        steps = np.zeros(until - at, np.int64)
        steps[starts[first:last] - at] = differences[first:last]
        steps[0] += differences[:first].sum()
        places = np.cumsum(steps)
        places += np.arange(at, until)
        if back:
            out[at:until] = source[places]
        else:
            out[places] = source[at:until]


def _strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data))


def marker_places(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all markers that lie within one text, ascending, and the numbers of their texts."""
    if len(data) < WIDTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    found = np.flatnonzero((data[:-2] == ord("<")) & (data[2:] == ord(">")))
    found = found[np.isin(data[found + 1], [ord(m[1]) for m in MARKERS])]
    owner = np.searchsorted(bounds, found, "right") - 1
    inside = found + WIDTH <= bounds[owner + 1]
    return found[inside], owner[inside]


def arranged(texts: pa.Array, h: np.ndarray, rate: int, suffix_first: int) -> tuple:
    """Lines, form number, characters of prefix and middle, and output of each text."""
    data, bounds = text_buffer(texts)
    count, ends = len(texts), bounds[1:]
    breaks = np.flatnonzero(data == ord("\n")) + 1
    before = np.searchsorted(breaks, bounds, "right")
    filled = ends > bounds[:-1]
    whole = np.zeros(count, bool)
    whole[filled] = data[ends[filled] - 1] == ord("\n")
    lines = np.diff(before) + (filled & ~whole)

    picks = np.sort(h[:, :2] % (lines + 1)[:, None], axis=1)
    # The end of the k-th line of a text: its k-th line break, or the text's end for a last line without one.
    line_ends = np.append(breaks, 0)
    cuts = [np.where(p == 0, bounds[:-1], np.where(p > np.diff(before), ends, line_ends[np.minimum(before[:-1] + p - 1, len(breaks))]))
            for p in picks.T]
    marked = np.zeros(count, bool)
    marked[marker_places(data, bounds)[1]] = True
    form = np.where(~filled | marked | (h[:, 2] % 100 >= rate), 0, np.where(h[:, 3] % 100 < suffix_first, 2, 1))

    part_starts = np.stack([bounds[:-1], cuts[0], cuts[1]], 1)
    part_ends = np.stack([cuts[0], cuts[1], ends], 1)
    sizes = part_ends - part_starts
    out_bounds = np.concatenate([[0], np.cumsum(ends - bounds[:-1] + np.where(form > 0, 3 * WIDTH, 0))])
    out = np.empty(out_bounds[-1], np.uint8)
    to = part_starts - bounds[:-1, None] + out_bounds[:-1, None]
    for kind, (order, markers) in ORDERS.items():
        rows = np.flatnonzero(form == kind)
        at = out_bounds[rows]
        for part, marker in zip(order, markers, strict=True):
            out[at[:, None] + np.arange(WIDTH)] = np.frombuffer(marker.encode(), np.uint8)
            to[rows, part] = at + WIDTH
            at = at + WIDTH + sizes[rows, part]
    moved(data, part_starts.ravel(), part_ends.ravel(), (to - part_starts).ravel(), out)

    leads = (data & 0xC0) != 0x80
    prefix, middle = ([np.count_nonzero(leads[a:b]) for a, b in zip(part_starts[:, k], part_ends[:, k], strict=True)] for k in (0, 1))
    return lines, form, prefix, middle, _strings(out, out_bounds)


def restored(outputs: pa.Array, forms: np.ndarray) -> pa.Array:
    """The texts that ``outputs`` were made from, given their form numbers."""
    data, bounds = text_buffer(outputs)
    places, owner = marker_places(data, bounds)
    out_bounds = np.concatenate([[0], np.cumsum(np.diff(bounds) - np.where(forms > 0, 3 * WIDTH, 0))])
    starts = np.stack([out_bounds[:-1]] * 3, 1)
    ends, shifts = starts.copy(), np.stack([bounds[:-1] - out_bounds[:-1]] * 3, 1)
    ends[:, 0] = out_bounds[1:]
    for kind, (order, _) in ORDERS.items():
        rows = np.flatnonzero(forms == kind)
        # A text without markers of its own has exactly three in its output.
        at = places[np.isin(owner, rows)].reshape(-1, 3)
        sizes = np.diff(np.concatenate([at, bounds[rows + 1][:, None]], 1), axis=1) - WIDTH
        place = out_bounds[rows]
        for part in range(3):
            k = order.index(part)
            starts[rows, part], ends[rows, part] = place, place + sizes[:, k]
            shifts[rows, part] = at[:, k] + WIDTH - place
            place = place + sizes[:, k]
    out = np.empty(out_bounds[-1], np.uint8)
    moved(data, starts.ravel(), ends.ravel(), shifts.ravel(), out, back=True)
    return _strings(out, out_bounds)


def fill_in_middle(docs: DataFrame, seed: int = 7, rate: int = 100, suffix_first: int = 50) -> DataFrame:
    """Each document's text arranged for fill-in-the-middle training.

    ``rate`` percent of the texts are rearranged, ``suffix_first`` percent of
    those with the suffix first. Returns doc_id, n (lines), form, prefix_chars,
    middle_chars (null if plain) and output.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                h = np.stack([part.column(k).to_numpy() for k in range(2, 6)], 1)
                lines, form, prefix, middle, output = arranged(part.column(1), h, rate, suffix_first)
                plain = form == 0
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(lines, pa.int64()), pa.array(FORMS).take(pa.array(form)),
                     pa.array(prefix, pa.int64(), mask=plain), pa.array(middle, pa.int64(), mask=plain), output],
                    names=[c.split()[0] for c in ARRANGED.split(", ")])

    doc_id = F.col("doc_id")
    rows = docs.select(doc_id.cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                       *[h.alias(f"h{k}") for k, h in enumerate(draws(seed, doc_id), 1)])
    return rows.mapInArrow(run, ARRANGED)


def with_restored(arranged_docs: DataFrame) -> DataFrame:
    """``arranged_docs`` with the original text rebuilt from output and form, as column restored."""
    names = arranged_docs.columns
    output, form = names.index("output"), names.index("form")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, output):
                kinds = np.array([FORMS.index(f) for f in part.column(form).to_pylist()], np.int64)
                yield pa.RecordBatch.from_arrays([*part.columns, restored(part.column(output), kinds)], names=[*names, "restored"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in arranged_docs.schema.fields)
    return arranged_docs.mapInArrow(run, f"{schema}, restored string")
