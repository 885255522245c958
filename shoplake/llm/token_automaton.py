"""Byte-level BPE by an automaton over tokens.

The automaton starts with one state per byte, from which every byte may
follow. Each merge rule (u, v), in order, adds one gadget: an arc for the new
token ``uv`` wherever an arc for ``u`` leads on to ``v``, a state after ``uv``
that allows what the state after ``v`` allows, and the arc for ``v`` is taken
away from the state after ``u``. A path then spells a word's bytes exactly if
its arc labels are the word's BPE tokens.

Storing every arc would take the square of the vocabulary. A gadget changes a
single arc and copies the rest, so a state keeps only which state it was
copied from and when; ``follows`` walks these copies, and its answers fill the
transition table that encoding drives through.

Defined results: null and empty texts encode to no tokens; texts of any
length and bytes encode whole, word by word.
"""

from __future__ import annotations

import hashlib
import json
import re
import sys
import unicodedata
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

# Words: contractions, then runs of letters, of digits and of other characters with the space before them, then white space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
# The same for texts of Latin-1 characters alone, which Python's faster ``re`` can split.
LATIN, DIGITS, GAPS = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff", "0-9\xb2\xb3\xb9\xbc-\xbe", "\t-\r \x85\xa0"
LATIN_WORDS = (f"'s|'t|'re|'ve|'m|'ll|'d| ?[{LATIN}]+| ?[{DIGITS}]+| ?[^{GAPS}{LATIN}{DIGITS}]+"
               f"|[{GAPS}]+(?![^{GAPS}])|[{GAPS}]+")
CACHED_WORDS = 400_000
DIGEST = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])
ENCODED = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32()))])


def byte_names() -> dict[str, int]:
    """The printable characters that vocabulary files write for the 256 bytes.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, are written as the characters from code point 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def newer_characters() -> str:
    """Ranges of letters and digits that the ``regex`` module knows but Python's own, older Unicode tables leave unassigned.

    Tokenizers split words by tables as old as Python's, where these are neither.
    """
    every = "".join(map(chr, [*range(0x80, 0xD800), *range(0xE000, sys.maxunicode + 1)]))
    found = [ord(c) for c in regex.findall(r"[\p{L}\p{N}]", every) if unicodedata.category(c) == "Cn"]
    starts = [c for c, before in zip(found, [-1, *found], strict=False) if c != before + 1]
    ends = [c for c, after in zip(found, [*found[1:], -1], strict=True) if after != c + 1]
    return "".join(f"{chr(a)}-{chr(b)}" for a, b in zip(starts, ends, strict=True))


class Automaton:
    """The compiled automaton of a tokenizer file's text."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        names = byte_names()
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.specials = {t["content"]: t["id"] for t in spec.get("added_tokens", ())}
        self.ids = {bytes(names[c] for c in t): i for t, i in vocab.items() if t not in self.specials}
        self.labels: list[bytes] = [b""] * (1 + max([*vocab.values(), *self.specials.values()]))
        for label, i in [*self.ids.items(), *((s.encode(), i) for s, i in self.specials.items())]:
            self.labels[i] = label
        self.numerals = [str(i) for i in range(len(self.labels))]
        self.reach: dict[bytes, int] = {}
        for label in self.ids:
            self.reach[label[:2]] = max(len(label), self.reach.get(label[:2], 0))
        self.taken: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}
        for when, pair in enumerate(merges):
            u, v = (vocab[x] for x in (pair.split(" ") if isinstance(pair, str) else pair))
            self._add_gadget(when, u, v)
        self.table: dict[tuple[int, int], bool] = {}
        self.words: dict[str, list[int]] = {}
        self.find_latin_words = re.compile(LATIN_WORDS).findall
        self.find_words = regex.compile(WORDS).findall
        newer = newer_characters()
        self.newer = regex.compile(f"[{newer}]").search if newer else None
        older = WORDS.replace(r"[^\p{White_Space}\p{L}\p{N}]", rf"(?:[{newer}]|[^\p{{White_Space}}\p{{L}}\p{{N}}])")
        for kind in (r"\p{L}+", r"\p{N}+"):
            older = older.replace(f" ?{kind}", f" ?(?:(?![{newer}]){kind[:-1]})+")
        self.find_older_words = regex.compile(older).findall
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")") if self.specials else None

    def _add_gadget(self, when: int, u: int, v: int) -> None:
        """Take the arc ``v`` from the state after ``u``; make the token ``uv`` from copies of both."""
        self.taken.setdefault((u, v), when)
        self.made.setdefault(self.ids[self.labels[u] + self.labels[v]], (when, u, v))

    def follows(self, a: int, b: int) -> bool:
        """Whether the state after token ``a`` has an arc for ``b``."""
        known = self.table.get((a, b))
        if known is None:
            known = self.table[a, b] = self._free_until(a, b, len(self.taken) + len(self.made) + 1)
        return known

    def encode_word(self, word: bytes) -> list[int]:
        """The labels of the only path that spells ``word``.

        Drives along the longest arcs and turns back at dead ends. A place in the
        word is reached by one path only, so a dead place stays dead.
        """
        path: list[int] = []
        at, end, dead = 0, len(word), set()
        most = end
        while at < end:
            for stop in range(min(most, end, at + self.reach.get(word[at:at + 2], 1)), at, -1):
                token = self.ids.get(word[at:stop])
                if token is not None and stop not in dead and (
                        self.follows(path[-1], token) if path else True) and self.spells_alone(token):
                    path.append(token)
                    at, most = stop, end
                    break
            else:
                if not path:
                    raise ValueError("the vocabulary lacks a byte")
                dead.add(at)
                most = at - 1
                at -= len(self.labels[path.pop()])
        return path

    def spells_alone(self, token: int) -> bool:
        """Whether the merges can make ``token`` from its own bytes."""
        made = self.made.get(token)
        return len(self.labels[token]) == 1 or (made is not None and self.joins(token, *made))

    def joins(self, token: int, when: int, u: int, v: int) -> bool:
        known = self.table.get((-1, token))
        if known is None:
            known = self.spells_alone(u) and self.spells_alone(v) and self._free_until(u, v, when)
            self.table[-1, token] = known
        return known

    def _free_until(self, a: int, b: int, now: int) -> bool:
        """Whether the state after ``a`` still has its arc for ``b`` when merge ``now`` comes.

        The younger token's state or arc was copied when the token was made, so
        the question moves on to the token that it was copied from, at that time.
        """
        while True:
            if self.taken.get((a, b), now) < now:
                return False
            when_a, _, last = self.made.get(a, (-1, a, a))
            when_b, first, _ = self.made.get(b, (-1, b, b))
            if when_a == when_b == -1:
                return True
            if a == b:
                now, a, b = when_a, last, first
            elif when_a > when_b:
                now, a = when_a, last
            else:
                now, b = when_b + 1, first

    def split(self, text: str) -> list[str]:
        """The words that merges never cross."""
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self.find_older_words(text) if self.newer and self.newer(text) else self.find_words(text)
        return self.find_latin_words(text)

    def _ids_of(self, word: str) -> list[int]:
        found = self.words.get(word)
        if found is None:
            if len(self.words) >= CACHED_WORDS:
                self.words.clear()
                self.table.clear()
            found = self.words[word] = self.encode_word(word.encode("utf-8", "replace"))
        return found

    def encode(self, text: str | None) -> list[int]:
        """Token ids of ``text``; the tokenizer's special tokens are recognised in it."""
        ids: list[int] = []
        for part in self.special.split(text or "") if self.special else [text or ""]:
            if part in self.specials:
                ids.append(self.specials[part])
            else:
                for word in map(self._ids_of, self.split(part)):
                    ids += word
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text that the ids' arc labels spell."""
        return b"".join(map(self.labels.__getitem__, ids)).decode("utf-8", "replace")


_compiled: dict[str, Automaton] = {}


def compiled(tokenizer_json: str) -> Automaton:
    """The automaton, compiled once in each Python process."""
    key = hashlib.sha256(tokenizer_json.encode()).hexdigest()
    if key not in _compiled:
        _compiled.clear()
        _compiled[key] = Automaton(tokenizer_json)
    return _compiled[key]


def map_texts(docs: DataFrame, tokenizer_file: str, row: Callable[[Automaton, int, str | None], tuple],
              schema: pa.Schema) -> DataFrame:
    """One row for each document: what ``row`` makes of the automaton, the id and the text."""
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = compiled(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                rows = [row(automaton, i.as_py(), t.as_py()) for i, t in zip(part.column(0), part.column(1), strict=True)]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return docs.select("doc_id", "text").mapInArrow(run, from_arrow_schema(schema))


def encoded(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id and the token ids of each whole text."""
    return map_texts(docs, tokenizer_file, lambda a, i, t: (i, a.encode(t)), ENCODED)


def round_trip_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them."""
    def digest(automaton: Automaton, doc_id: int, text: str | None) -> tuple:
        ids = automaton.encode(text)
        listed, decoded = ",".join(map(automaton.numerals.__getitem__, ids)), automaton.decode(ids)
        return (doc_id, len(ids), hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())

    return map_texts(docs, tokenizer_file, digest, DIGEST)
