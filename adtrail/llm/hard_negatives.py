"""Hard negatives: for an anchor and one of its positives, the closest rows of other labels.

Scores are exact integer inner products of quantised vectors.  A segment of a vector is
summed up by its mean and its deviation, the length of what the mean leaves over.  For
two vectors, the means' product plus or minus the deviations' product bounds what the
segment adds to their score.  At first the whole vector is one segment.  Step by step its
first half is replaced by exact products and the other half becomes the segment, and
rows that can't matter by the bounds leave.  Only what is left in the end has a score.

Rows lie in blocks of bounded size.  Each anchor visits every block, and the best rows
of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adtrail.llm.frames import batch, binary_array, saved

#: A vector is refined where so many parts of it would leave one: after half of it, three quarters and so on.
PARTS = (2, 4, 8, 16)

#: The most rows in a block, which one task holds, and the fewest worth a block of their own.
BLOCK_ROWS, FEWEST_ROWS = 200_000, 4_000

POSITIVES = "array<struct<id:bigint,score:bigint>>"


class Summaries:
    """Integer vectors as pieces, with the mean and deviation of the segment from each piece on."""

    def __init__(self, vectors: np.ndarray):
        size = vectors.shape[1]
        edges = sorted({0, *(size - size // part for part in PARTS), size})
        self.pieces = [np.ascontiguousarray(vectors[:, a:b]) for a, b in zip(edges, edges[1:])]
        self.segments = []
        for start in edges[:-1]:
            rest = vectors[:, start:]
            # Scaled by the root of the length, so that products need no further factor.
            mean = rest.mean(axis=1) * np.sqrt(size - start)
            self.segments.append((mean, np.sqrt(np.maximum(np.square(rest).sum(axis=1) - mean**2, 0))))

    def rest(self, rows: np.ndarray, piece: int, anchor: Summaries, nth: int) -> tuple[np.ndarray, np.ndarray]:
        """(middle, half the width) of what the pieces from ``piece`` on can add to a score with an anchor."""
        (mean, deviation), (own_mean, own_deviation) = self.segments[piece], anchor.segments[piece]
        middle = mean[rows] * own_mean[nth]
        # A little wider than the formula, for what rounding takes.
        return middle, deviation[rows] * own_deviation[nth] * (1 + 1e-9) + 1e-6 * (1 + np.abs(middle))

    def score(self, rows: np.ndarray, pieces: slice, anchor: Summaries, nth: int) -> np.ndarray:
        """What some pieces add to the score of each of ``rows`` with an anchor."""
        return sum((own[rows] @ other[nth] for own, other in zip(self.pieces[pieces], anchor.pieces[pieces])), np.zeros(len(rows)))


def best_in_ranges(block: Summaries, ids: np.ndarray, rows: np.ndarray, anchor: Summaries, nth: int,
                   low: np.ndarray, high: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ids, scores) of the ``count`` best ``rows`` with ``low <= 100 * score <= high``, for each such range.

    Greater scores come first, equal ones by id.
    """
    floor, ceiling = low.min() / 100, high.max() / 100
    sums = np.zeros(len(rows))
    for piece in range(len(block.pieces)):
        middle, width = block.rest(rows, piece, anchor, nth)
        if piece == 1 and len(rows) > 20 * count:
            # The likeliest rows are scored at once; what they reach rules out most others.
            likely = np.argpartition(-sums - middle, 20 * count)[: 20 * count]
            scores = sums[likely] + block.score(rows[likely], slice(piece, None), anchor, nth)
            reached = []
            for a, b in zip(low, high):
                fit = np.sort(scores[(100 * scores >= a) & (100 * scores <= b)])
                reached.append(fit[-count] if len(fit) >= count else a / 100)
            floor = max(floor, min(reached))
        possible = (sums + middle + width >= floor) & (sums + middle - width <= ceiling)
        rows, sums = rows[possible], sums[possible]
        sums = sums + block.score(rows, slice(piece, piece + 1), anchor, nth)
    for a, b in zip(low, high):
        fit = np.flatnonzero((100 * sums >= a) & (100 * sums <= b))
        fit = fit[np.lexsort((ids[rows[fit]], -sums[fit]))[:count]]
        yield ids[rows[fit]], sums[fit].astype(np.int64)


def _vectors(column: pa.Array) -> np.ndarray:
    return np.stack([np.frombuffer(v.as_buffer(), np.float64) for v in column])


def _visit(block: tuple[np.ndarray, np.ndarray, Summaries], anchors: pa.RecordBatch, negatives: bool,
           count: int) -> pa.RecordBatch:
    """The block's best rows for each anchor: of its own label, or of others for each of its positives."""
    ids, labels, rows = block
    own = Summaries(_vectors(anchors.column("vector")))
    found = []
    for nth, (anchor, label, positives) in enumerate(zip(*[anchors.column(c).to_pylist() for c in ("id", "label", "positives")])):
        if negatives:
            scores = np.array([p["score"] for p in positives])
            low, high = scores * 30, scores * 90
        else:
            positives, low, high = [{"id": None, "score": None}], np.array([-np.inf]), np.array([np.inf])
        some = np.flatnonzero(labels != label if negatives else (labels == label) & (ids != anchor))
        for p, (best, reached) in zip(positives, best_in_ranges(rows, ids, some, own, nth, low, high, count)):
            found.extend((anchor, p["id"], p["score"], other, score) for other, score in zip(best.tolist(), reached.tolist()))
    columns = list(zip(*found)) or [[]] * 5
    return batch({c: pa.array(v, pa.int64()) for c, v in zip(("anchor", "positive", "positive_score", "other", "score"), columns)})


def _blocks(negatives: bool, count: int):
    """Rows sorted so that each block's own come before its anchors; those pass by in batches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, block = None, [], None
        for rows in batches:
            # Where a new block or its anchors begin.
            kind = rows.column("block").to_numpy() * 2 + rows.column("asks").to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero(np.diff(kind)) + 1).tolist(), len(kind)] if len(kind) else []
            for start, end in zip(edges, edges[1:]):
                part = rows.slice(start, end - start)
                if kind[start] // 2 != number:
                    number, parts, block = kind[start] // 2, [], None
                if kind[start] % 2 == 0:
                    parts.append(part)
                elif parts:
                    if block is None:
                        ids, labels = (np.concatenate([p.column(c).to_numpy() for p in parts]) for c in ("id", "label"))
                        block = ids, labels, Summaries(np.concatenate([_vectors(p.column("vector")) for p in parts]))
                    yield _visit(block, part, negatives, count)
    return run


def _search(rows: DataFrame, anchors: DataFrame, blocks: int, negatives: bool, count: int) -> DataFrame:
    """(anchor, positive, positive_score, other, score): the best of each block."""
    own = rows.select("id", "label", "vector", F.lit(False).alias("asks"), F.lit(None).cast(POSITIVES).alias("positives"),
                      F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"))
    asked = anchors.select("id", "label", "vector", "asks", "positives",
                           F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    return own.unionByName(asked).repartitionById(blocks, F.col("block")).sortWithinPartitions("block", "asks") \
        .mapInArrow(_blocks(negatives, count), "anchor long, positive long, positive_score long, other long, score long")


def _quantise(scale: int):
    """(id, label, embedding) to the same with ``floor(scale * x)`` of each component, as packed doubles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = [np.floor(scale * np.array(v, np.float64)) for v in rows.column("embedding").to_pylist()]
            if any(np.square(v).sum() >= 2**53 / 100 for v in found):
                raise ValueError("components are too great for exact scores; use a smaller scale")
            yield batch({"id": rows.column("id"), "label": rows.column("label"), "vector": binary_array(found),
                         "asks": rows.column("asks")})
    return run


def hard_negatives(embeddings: DataFrame, anchors: Column | str, positives: int = 5, negatives: int = 10,
                   scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding",
                   label_column: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``anchors`` says which rows are anchors.  An anchor's positives are its best
    ``positives`` other rows of the same label; for each, the best ``negatives`` rows of
    other labels with 30 to 90 % of the positive's score are returned.  Ties go to the
    smaller id.  Rows with a NULL id, label or vector and those with a NULL or
    non-finite component take no part.  Vectors must have one length and ids must differ.
    """
    rows = embeddings.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
        F.col(vector_column).cast("array<double>").alias("embedding"),
        F.coalesce(F.expr(anchors) if isinstance(anchors, str) else anchors, F.lit(False)).alias("asks"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0)).where(sound)
    packed = saved(rows.mapInArrow(_quantise(scale), "id long, label long, vector binary, asks boolean"))
    count = packed.count()
    blocks = max(-(-count // BLOCK_ROWS), min(rows.sparkSession.sparkContext.defaultParallelism, count // FEWEST_ROWS), 1)
    asking = packed.where("asks")

    near = _search(packed, asking.withColumn("positives", F.lit(None).cast(POSITIVES)), blocks, False, positives)
    first = Window.partitionBy("anchor").orderBy(F.desc("score"), "other")
    near = saved(near.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= positives)
                 .groupBy("anchor").agg(F.collect_list(F.struct(F.col("other").alias("id"), "score")).alias("positives")))

    far = _search(packed, asking.join(near, F.col("id") == F.col("anchor")).drop("anchor"), blocks, True, negatives)
    first = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "other")
    return far.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= negatives).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("other").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
