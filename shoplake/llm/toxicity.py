"""Score texts for toxicity with averaged subword embeddings and a linear softmax.

A text is the bag of its words' character n-grams, word boundaries included.
Each n-gram has an embedding, the text is their average, and a linear softmax
on top tells toxic from clean; embeddings and softmax are trained together.
Misspelt words that training never saw share most of their n-grams, and so
their vectors, with words that it did see.

Training runs in numpy on a bounded sample of labelled texts. Scoring needs
only each n-gram's embedding times the softmax weights, one number per n-gram,
so the model that tasks receive is a fixed-size table.

Defined results: null and empty texts get the score of an empty bag; repeated
rows get equal scores; very long texts are scored whole, piece by piece; an
empty table gives an empty result. Without labels of both kinds every text
scores 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZES = (3, 4, 5, 6)
BUCKET_BITS = 17
DIMENSIONS = 4
GAIN = 100.0
SAMPLE = 2400
EPOCHS = 25
LEAST_TEXTS = 4
RATE = 0.02
BATCH = 64
DECAY = 1e-5
PIECE = 1 << 19

SPACE = 32
# Bytes that end a word: white space and ASCII punctuation that does not stand in for letters.
LETTERS = np.full(256, SPACE, np.uint8)
for _b in (*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256), *b"@$"):
    LETTERS[_b] = _b


def _pieces(text: str | None) -> Iterator[np.ndarray]:
    """The text's letters with a space at both ends, cut at spaces into bounded pieces."""
    data = LETTERS[np.frombuffer(f" {(text or '').lower()} ".encode("utf-8", "replace"), np.uint8)]
    start = 0
    while len(data) - start > PIECE:
        gaps = np.flatnonzero(data[start + 1:start + PIECE] == SPACE)
        end = start + 1 + int(gaps[-1]) if len(gaps) else start + PIECE
        yield data[start:end + 1]
        start = end
    yield data[start:]


def _ngrams(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, the bucket of the n-gram at each position and whether it lies in one word."""
    spaces = np.cumsum(data == SPACE, dtype=np.int32)
    code = data.astype(np.uint32) + np.uint32(1)
    rolled = code
    for n in range(2, SIZES[-1] + 1):
        rolled = rolled[:-1] * np.uint32(0x01000193) + code[n - 1:]
        if n in SIZES and len(rolled):
            mixed = (rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            yield mixed >> np.uint32(32 - BUCKET_BITS), spaces[n - 2:len(spaces) - 1] == spaces[:len(spaces) - n + 1]


def _blocks(texts) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pieces of many texts put together: letters, starts and the texts' numbers."""
    held, owners, size = [], [], 0
    for i, text in enumerate(texts):
        for piece in _pieces(text):
            held.append(piece)
            owners.append(i)
            size += len(piece)
            if size >= PIECE:
                yield np.concatenate(held), np.cumsum([0, *map(len, held[:-1])]), np.array(owners)
                held, owners, size = [], [], 0
    if held:
        yield np.concatenate(held), np.cumsum([0, *map(len, held[:-1])]), np.array(owners)


def score(weights: np.ndarray, bias: float, texts) -> np.ndarray:
    """Probability of toxic for each text, from one weight per n-gram bucket."""
    total, count = np.zeros(len(texts)), np.zeros(len(texts))
    for data, starts, owners in _blocks(texts):
        for buckets, inside in _ngrams(data):
            at = np.minimum(starts, len(buckets) - 1)
            np.add.at(total, owners, np.add.reduceat(np.where(inside, weights[buckets], np.float32(0)), at, dtype=np.float64))
            np.add.at(count, owners, np.add.reduceat(inside, at, dtype=np.int64))
    return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + bias, -30, 30)))


def _bags(texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each text's distinct n-gram buckets and their shares."""
    bags = []
    for text in texts:
        counts = np.zeros(1 << BUCKET_BITS, np.int64)
        for piece in _pieces(text):
            for buckets, inside in _ngrams(piece):
                counts += np.bincount(buckets[inside], minlength=len(counts))
        found = np.flatnonzero(counts)
        bags.append((found.astype(np.int32), (counts[found] * (GAIN / max(1, counts.sum()))).astype(np.float32)))
    return bags


def _shared(bags: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """The bags without n-grams of fewer than ``LEAST_TEXTS`` texts, which would only be learnt by heart."""
    texts_with = np.zeros(1 << BUCKET_BITS, np.int32)
    for found, _ in bags:
        texts_with[found] += 1
    return [(found[keep], share[keep]) for found, share in bags for keep in [texts_with[found] >= LEAST_TEXTS]]


def train(texts: list[str | None], labels: list[int], epochs: int = EPOCHS, seed: int = 0) -> tuple[np.ndarray, float]:
    """Fit embeddings and softmax; return the weight per bucket and the bias."""
    return _train(_bags(texts), labels, epochs, seed)


def _train(bags: list[tuple[np.ndarray, np.ndarray]], labels: list[int], epochs: int = EPOCHS, seed: int = 0) -> tuple[np.ndarray, float]:
    y = np.array(labels, np.float32)
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    if len(set(labels)) < 2:
        return weights, -30.0
    rng, bags = np.random.default_rng(seed), _shared(bags)
    # Buckets that no text fills keep the weight 0, so only the others are trained.
    filled = np.unique(np.concatenate([found for found, _ in bags]))
    bags = [(np.searchsorted(filled, found), share) for found, share in bags]
    size = len(filled)
    steps = epochs * -(-len(bags) // BATCH)
    embed = np.zeros((DIMENSIONS, size), np.float32)
    soft = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    params = [embed, soft, bias]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for epoch in range(epochs):
        order = rng.permutation(len(bags))
        for at in range(0, len(order), BATCH):
            batch = order[at:at + BATCH]
            lengths = np.array([len(bags[i][0]) for i in batch])
            ids, share = np.concatenate([bags[i][0] for i in batch]), np.concatenate([bags[i][1] for i in batch])
            row = np.repeat(np.arange(len(batch)), lengths)
            mean = np.stack([np.bincount(row, share * embed[k][ids], len(batch)) for k in range(DIMENSIONS)], 1)
            logits = mean @ soft + bias
            chance = np.exp(logits - logits.max(1, keepdims=True))
            chance /= chance.sum(1, keepdims=True)
            error = (chance - np.stack([1 - y[batch], y[batch]], 1)) * np.float32(1 / len(batch))
            back = error @ soft.T
            grads = [np.array([np.bincount(ids, share * back[:, k][row], size) for k in range(DIMENSIONS)], np.float32),
                     mean.T @ error, error.sum(0)]
            grads[0] += DECAY * embed
            rate = RATE * (1 - step / steps)  # falls to zero, so that the last texts seen don't sway the result
            step += 1
            for p, g, m, v in zip(params, grads, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
    difference = soft[:, 1] - soft[:, 0]
    weights[filled] = difference @ embed * GAIN
    return weights, float(bias[1] - bias[0])


def training_texts(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """At most ``sample`` labelled texts, half of them toxic where there are enough, chosen by a hash of the id."""
    known = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample // 2)
        chosen = part if chosen is None else chosen.union(part)
    texts = docs.select(F.col("doc_id").alias("text_id"), F.col("text").alias("text"))
    return (texts.join(F.broadcast(chosen), F.col("text_id") == F.col("doc_id"))
            .select("doc_id", "text", F.col("toxic").cast("int").alias("toxic")))


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[np.ndarray, float]:
    """Train on a bounded sample of the labelled documents.

    Tasks turn the texts into bags, which hold each bucket once however long a
    text is; only those come to the driver.
    """
    def bagged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = _bags(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic"), pa.array([b.tobytes() for b, _ in bags], pa.binary()),
                 pa.array([share.tobytes() for _, share in bags], pa.binary())], names=["doc_id", "toxic", "buckets", "shares"])

    texts = training_texts(docs, labels, sample).withColumn("doc_id", F.col("doc_id").cast("long"))
    rows = texts.mapInArrow(bagged, "doc_id long, toxic int, buckets binary, shares binary").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["buckets"], r["shares"]))
    bags = [(np.frombuffer(r["buckets"], np.int32), np.frombuffer(r["shares"], np.float32)) for r in rows]
    return _train(bags, [r["toxic"] for r in rows])


def toxic_score(model: tuple[np.ndarray, float], text: Column, docs: DataFrame) -> Column:
    """The score of ``text`` as a column for use on ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        weights, bias = shared.value
        return pd.Series(score(weights, bias, texts.tolist()))

    return scored(text)
