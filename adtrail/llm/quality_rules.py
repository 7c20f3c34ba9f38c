"""Quality rules: fixed limits and gradient-boosted trees over statistics of whole documents.

The trees are grown on the driver from the statistics of a bounded labelled sample.
For statistics that can only speak against a text, such as its share of repeated
words, the trees are held to be monotonic: more of it never raises the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.llm.frames import per_batch
from adtrail.llm.words import hash_spans, mix, ngram_hashes, runs, word_spans

#: The most labelled rows of each class that the trees are grown on.
ROWS_PER_CLASS = 4000

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: What the trees look at, and whether a greater value may only lower (-1) the score.
STATISTICS = {"symbols_per_word": -1, "duplicate_line_share": -1, "repeated_word_share": -1,
              "echo_share": -1, "exclamation_share": -1, "capital_share": 0, "word_length": 0,
              "distinct_word_share": 0}


def _per_text(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over each text's stretch."""
    return np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[places])


def _again(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element: whether its text has an equal one anywhere, and whether it has one before."""
    if not len(hashes):
        return np.zeros(0, bool), np.zeros(0, bool)
    keys = mix(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, later


def measure(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(COUNTS as integers, STATISTICS as floats), a row per whole text; NULL has no words."""
    counts, statistics = [], []
    for _, _, data, offsets in runs(texts):
        texts_here = np.arange(len(offsets) - 1)
        starts, ends, n = word_spans(data, offsets)
        places = np.concatenate(([0], np.cumsum(n)))
        owner = np.repeat(texts_here, n)
        words = hash_spans(data, starts, ends)

        # Words inside an eight-word window that the text has twice or more, each counted once.
        windows, whole = ngram_hashes(words, n, 8)
        at = np.flatnonzero(whole)
        at = at[_again(windows[at], owner[at])[0]]
        cover = np.zeros(len(words) + 8, np.int64)
        np.add.at(cover, at, 1)
        np.add.at(cover, at + 8, -1)
        repeated = np.cumsum(cover)[: len(words)] > 0

        # Lines with a word; a text's end closes its last line.
        cuts = np.unique(np.concatenate((np.flatnonzero(data == 10), offsets[1:]))) if len(data) else offsets[:1]
        first = np.concatenate(([0], cuts[:-1] + (data[np.minimum(cuts[:-1], len(data) - 1)] == 10))) if len(data) else cuts
        # An end that is also a line feed of the next text opens an empty line before it.
        held = np.searchsorted(starts, cuts) > np.searchsorted(starts, first)
        line_owner = np.searchsorted(offsets, first[held], "right") - 1
        lines = hash_spans(data, first[held], cuts[held])
        copied = np.bincount(line_owner[_again(lines, line_owner)[1]], minlength=len(n))
        line_count = np.bincount(line_owner, minlength=len(n))

        solid = np.zeros(len(data) + 1, np.int64)
        np.add.at(solid, starts, 1)
        np.add.at(solid, ends, -1)
        inside = np.cumsum(solid)[:-1] > 0
        chars = _per_text(inside & (data & 0xC0 != 0x80), offsets)
        symbols = _per_text(SYMBOLS[data], offsets)
        repeats = _per_text(repeated, places)
        echo = np.zeros(len(words), bool)
        echo[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
        counts.append(np.stack((n, chars, symbols, copied, repeats), 1).astype(np.int64))
        n1, c1 = np.maximum(n, 1), np.maximum(chars, 1)
        statistics.append(np.stack((
            symbols / n1, copied / np.maximum(line_count, 1), repeats / n1, _per_text(echo, places) / n1,
            _per_text(data == 33, offsets) / n1, _per_text((data >= 65) & (data <= 90), offsets) / c1, chars / n1,
            1 - _per_text(_again(words, owner)[1], places) / n1), 1))
    if not counts:
        return np.zeros((0, len(COUNTS)), np.int64), np.zeros((0, len(STATISTICS)))
    return np.concatenate(counts), np.concatenate(statistics)


class Trees(NamedTuple):
    """All trees in flat arrays, a row per tree; a leaf leads to itself."""
    feature: np.ndarray
    limit: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int
    base: float

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        odds, rows = np.full(len(statistics), self.base), np.arange(len(statistics))
        for tree in range(len(self.feature)):
            node = np.zeros(len(statistics), np.int64)
            for _ in range(self.depth):
                low = statistics[rows, self.feature[tree][node]] <= self.limit[tree][node]
                node = np.where(low, self.left[tree][node], self.right[tree][node])
            odds += self.value[tree][node]
        return 1 / (1 + np.exp(-odds))


def grow(statistics: np.ndarray, labels: np.ndarray, signs: list[int], trees: int = 40, depth: int = 3,
         rate: float = 0.3, bins: int = 64, least_weight: float = 1.0) -> Trees:
    """Boost trees on the logistic loss, splitting at quantiles of each statistic."""
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    base = float(np.log(share / (1 - share)))
    limits = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if len(labels) else np.zeros(1)
              for column in statistics.T]
    binned = [np.searchsorted(edges, column) for edges, column in zip(limits, statistics.T)]
    odds, nodes = np.full(len(labels), base), 2 ** (depth + 1) - 1
    flat = {k: np.zeros((trees, nodes), t) for k, t in
            (("feature", np.int64), ("limit", float), ("left", np.int64), ("right", np.int64), ("value", float))}
    flat["left"][:] = flat["right"][:] = np.arange(nodes)
    for tree in range(trees if len(set(labels.tolist())) > 1 else 0):
        chance = 1 / (1 + np.exp(-odds))
        pull, weight = labels - chance, chance * (1 - chance)
        waiting = [(0, np.arange(len(labels)), -np.inf, np.inf)]
        while waiting:
            node, rows, low, high = waiting.pop()
            value = lambda g, h: np.clip(g / (h + 1), low, high)
            total, mass = pull[rows].sum(), weight[rows].sum()
            best = (1e-6, None)
            for f, edges in enumerate(limits) if node < nodes // 2 else ():
                g = np.cumsum(np.bincount(binned[f][rows], pull[rows], len(edges) + 1))[:-1]
                h = np.cumsum(np.bincount(binned[f][rows], weight[rows], len(edges) + 1))[:-1]
                a, b = value(g, h), value(total - g, mass - h)
                gain = sum(v * s - (m + 1) * v * v / 2 for v, s, m in ((a, g, h), (b, total - g, mass - h)))
                gain -= value(total, mass) * total - (mass + 1) * value(total, mass) ** 2 / 2
                gain[(np.minimum(h, mass - h) < least_weight) | (signs[f] * (b - a) < 0)] = 0
                if len(gain) and gain.max() > best[0]:
                    k = int(gain.argmax())
                    best = (gain[k], (f, k, (a[k] + b[k]) / 2))
            if best[1] is None:
                flat["value"][tree, node] = rate * value(total, mass)
                odds[rows] += flat["value"][tree, node]
                continue
            f, k, middle = best[1]
            flat["feature"][tree, node], flat["limit"][tree, node] = f, limits[f][k]
            flat["left"][tree, node], flat["right"][tree, node] = 2 * node + 1, 2 * node + 2
            below = binned[f][rows] <= k
            # Neither side may pass the middle, or a deeper split could undo the order.
            sides = ((low, middle), (middle, high)) if signs[f] > 0 else ((middle, high), (low, middle))
            sides = sides if signs[f] else ((low, high), (low, high))
            waiting += [(2 * node + 1, rows[below], *sides[0]), (2 * node + 2, rows[~below], *sides[1])]
    return Trees(**flat, depth=depth, base=base)


def fit(sample: DataFrame) -> Trees:
    """Grow the trees on a bounded DataFrame (label, text); only the statistics reach the driver."""
    def work(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = measure(rows.column("text"))[1]
        yield pa.RecordBatch.from_arrays([rows.column("label"), pa.array(list(found), pa.list_(pa.float64()))],
                                         ["label", "found"])
    rows = sorted(map(tuple, sample.mapInArrow(per_batch(work), "label int, found array<double>").collect()))
    return grow(np.array([r[1] for r in rows]).reshape(len(rows), len(STATISTICS)), np.array([r[0] for r in rows]),
                list(STATISTICS.values()))


def judge(docs: DataFrame, trees: Trees, text_column: str = "text", least_words: int = 20,
          most_repeated: int = 30) -> DataFrame:
    """Add the counts of each whole text, ``base_failed`` and ``kept``.

    The fixed limits fail a text with under ``least_words`` words, or with over
    ``most_repeated`` % of its words in repeated eight-word windows.  Of the others the
    trees keep those that score 0.5 or more.  With the limits 1 and 100 the trees decide
    on every text that has a word.  A NULL or empty text has none and is never kept.
    """
    added = (*COUNTS, "base_failed", "kept")
    if clash := set(added) & set(docs.columns):
        raise ValueError(f"the table already has columns {sorted(clash)}")

    def work(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        counts, statistics = measure(rows.column(text_column))
        failed = (counts[:, 0] < max(least_words, 1)) | (100 * counts[:, 4] > most_repeated * counts[:, 0])
        kept = ~failed & (trees.scores(statistics) >= 0.5)
        yield pa.RecordBatch.from_arrays([*rows.columns, *map(pa.array, counts.T.copy()), pa.array(failed), pa.array(kept)],
                                         [*rows.schema.names, *added])
    empty = docs.limit(0).withColumns({c: F.lit(0).cast("long") for c in COUNTS}
                                      | {c: F.lit(False) for c in ("base_failed", "kept")})
    return docs.mapInArrow(per_batch(work), empty.schema)
