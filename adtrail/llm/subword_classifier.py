"""A text classifier on averaged vectors of hashed words, word pairs and character trigrams.

Every feature of a text has a learned vector; their average goes through a softmax
layer.  Vectors and layer are trained together by stochastic gradient descent on a
bounded sample of labelled rows.  As the layer is linear, a text's score needs only
one number per feature, so scoring adds up table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.llm.frames import batch, binary_array, per_batch
from adtrail.llm.words import hash_spans, mix, runs, word_spans

#: The most labelled rows of each class that a model is fitted on.
ROWS_PER_CLASS = 2000

BITS = 17

#: The bucket of a word that repeats the one before it, whichever it is.
ECHO = 1


def _features(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Buckets of all texts' features, by kind, each with the texts' offsets in them."""
    shift = np.uint64(64 - BITS)
    starts, ends, counts = word_spans(data, offsets)
    words = hash_spans(data, starts, ends)
    places = np.concatenate(([0], np.cumsum(counts)))
    pairs = mix(words + np.uint64(3))
    pairs[1:] = mix(words[:-1] * np.uint64(31) + words[1:])
    if len(words):
        pairs[1:][words[1:] == words[:-1]] = np.uint64(ECHO) << shift
        opening = places[:-1][counts > 0]
        pairs[opening] = mix(words[opening] + np.uint64(3))
    # Three bytes in a row; the last two of a text go on into the next one's place with zeros.
    wide = np.concatenate((data, np.zeros(2, np.uint8))).astype(np.uint32)
    code = wide[:-2] << np.uint32(16) | wide[1:-1] << np.uint32(8) | wide[2:]
    last = offsets[1:][np.diff(offsets) > 0] - 1
    code[last] &= np.uint32(0xFF0000)
    before = last - 1
    before = before[np.isin(before, offsets[1:] - 1, invert=True) & (before >= 0)]
    code[before] &= np.uint32(0xFFFF00)
    chars = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
    return [((words >> shift).astype(np.int64), places), ((pairs >> shift).astype(np.int64), places),
            (chars.astype(np.int64), offsets)]


def _counted(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """(label, text) to (label, buckets, counts), so that texts need not reach the driver."""
    buckets, counts = [], []
    for _, _, data, offsets in runs(rows.column("text")):
        kinds = _features(data, offsets)
        for i in range(len(offsets) - 1):
            found = np.unique(np.concatenate([b[o[i] : o[i + 1]] for b, o in kinds]), return_counts=True)
            buckets.append(found[0].astype(np.int32))
            counts.append(found[1].astype(np.float32))
    yield batch({"label": rows.column("label"), "buckets": binary_array(buckets), "counts": binary_array(counts)})


class Model(NamedTuple):
    """What each feature adds to the log-odds of label 1, averaged over a text's features."""
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability of label 1 for each whole text; NULL counts as empty."""
        found = []
        for _, _, data, offsets in runs(texts):
            total, number = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
            for buckets, places in _features(data, offsets):
                sums = np.concatenate(([0.0], np.cumsum(self.weights[buckets], dtype=np.float64)))
                total += np.diff(sums[places])
                number += np.diff(places)
            found.append(total / np.maximum(number, 1))
        return 1 / (1 + np.exp(-(np.concatenate(found) + self.bias))) if found else np.zeros(0)


def fit(sample: DataFrame, dimensions: int = 8, epochs: int = 5, rate: float = 2.0, seed: int = 5) -> Model:
    """Train on a bounded DataFrame (label, text).  Without both labels the model is undecided or constant."""
    rows = sample.mapInArrow(per_batch(_counted), "label int, buckets binary, counts binary").collect()
    rows = [(r["label"], np.frombuffer(r["buckets"], np.int32), np.frombuffer(r["counts"], np.float32))
            for r in sorted(rows, key=lambda r: (r["label"], r["buckets"], r["counts"])) if r["buckets"]]
    labels = np.array([label for label, _, _ in rows])
    if len(set(labels.tolist())) < 2:
        return Model(np.zeros(2**BITS, np.float32), float(np.sign(labels.sum() * 2 - len(labels))) * 3)
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / dimensions, 1 / dimensions, (2**BITS, dimensions)).astype(np.float32)
    layer, bias = np.zeros((2, dimensions), np.float32), np.zeros(2, np.float32)
    steps, done = epochs * len(rows), 0
    for _ in range(epochs):
        for i in random.permutation(len(rows)):
            label, buckets, counts = rows[i]
            share = counts / counts.sum()
            hidden = share @ vectors[buckets]
            odds = layer @ hidden + bias
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[label] -= 1
            error *= rate * (1 - done / steps)
            back = error @ layer
            layer -= np.outer(error, hidden)
            bias -= error * 0.1
            vectors[buckets] -= np.outer(share, back) * len(buckets) ** 0.5
            done += 1
    return Model(vectors @ (layer[1] - layer[0]), float(bias[1] - bias[0]))


def score(docs: DataFrame, model: Model, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """Add the model's probability of label 1 to each row, made of the whole text alone."""
    if score_column in docs.columns:
        raise ValueError(f"the table already has a column {score_column}")

    def work(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(model.scores(rows.column(text_column)))],
                                         [*rows.schema.names, score_column])
    return docs.mapInArrow(per_batch(work), docs.limit(0).withColumn(score_column, F.lit(0.0)).schema)
