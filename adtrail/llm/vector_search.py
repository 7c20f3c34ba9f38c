"""Approximate nearest neighbours by a forest of hash prefixes.

The index is dealt into blocks, and each block has its own forest.  A tree gives
every vector a string of 32 bits, one per random hyperplane, and is nothing but the
sorted array of those strings.  A query descends to its longest matching prefix in
every tree, then goes up in all trees at once, one bit at a time, until it has met
enough vectors.  Exact distances to these decide, and the blocks' answers are merged.

Equal vectors are searched once, however many rows hold them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adtrail.llm.frames import saved

BITS = 32

#: Vectors in a block of the index and in a chunk of queries; both fit in one task.
BLOCK_ROWS = 200_000


def _strings(vectors: np.ndarray, planes: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """The bit string of each vector in one tree, its first hyperplane in the highest bit."""
    return ((vectors @ planes > limits) @ (np.uint64(1) << np.arange(BITS, dtype=np.uint64)[::-1])).astype(np.uint64)


def search_block(vectors: np.ndarray, queries: np.ndarray, count: int, trees: int, share: float,
                 least: int, seed: int = 3) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query (rows, distances) of its nearest vectors found, ``count`` or more at a tie, nearest first."""
    random = np.random.default_rng(seed)
    enough = max(least, int(share * len(vectors)))
    sorted_rows, low, high = [], [], []
    for _ in range(trees):
        planes = random.standard_normal((vectors.shape[1], BITS)).astype(np.float32)
        limits = np.median((vectors[:20_000] @ planes), axis=0)
        strings = _strings(vectors, planes, limits)
        order = np.argsort(strings, kind="stable")
        strings, own = strings[order], _strings(queries, planes, limits)
        sorted_rows.append(order)
        # Where the vectors begin and end that share 0, 1, ... all bits with each query.
        drop = np.arange(BITS, -1, -1, dtype=np.uint64)
        start = own[:, None] >> drop << drop
        low.append(np.searchsorted(strings, start))
        high.append(np.searchsorted(strings, start + (np.uint64(1) << drop)))
    low, high = np.array(low), np.array(high)
    met = (high - low).sum(axis=0)
    depth = np.maximum((met >= min(enough, trees * len(vectors))).sum(axis=1) - 1, 0)
    found = []
    for q, query in enumerate(queries.astype(np.float64)):
        rows = np.unique(np.concatenate(
            [order[low[t, q, depth[q]] : high[t, q, depth[q]]] for t, order in enumerate(sorted_rows)]))
        far = np.sqrt(((vectors[rows].astype(np.float64) - query) ** 2).sum(axis=1))
        if len(rows) > count:
            near = far <= np.partition(far, count - 1)[count - 1]
            rows, far = rows[near], far[near]
        order = np.argsort(far, kind="stable")
        found.append((rows[order], far[order]))
    return found


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    arrays = column.combine_chunks()
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)


def usable(vector: str) -> Column:
    """Whether a vector takes part: not NULL, not zero, without NULL or non-finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, count: int = 10, trees: int = 48, share: float = 1.0,
            least: int = 2000, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, id column, score): the nearest rows found for each row that ``is_query`` picks.

    Score is the Euclidean distance in double precision; ties go to the smaller id, and
    a query's own id is left out.  Rows without id or usable vector take no part, and
    vectors of different lengths never meet.  A query looks at more vectors the greater
    ``share`` is: it goes up until its trees have met ``share`` times the block's size,
    at least ``least``, counting a vector once for each tree.
    """
    rows = saved(vectors.where(F.col(id_column).isNotNull() & usable(vector_column)).select(
        F.col(id_column).alias("id"), F.col(vector_column).cast("array<float>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))
        .withColumn("key", F.xxhash64("vector")).withColumn("size", F.size("vector")))
    kind = rows.schema["id"].dataType.simpleString()

    # No answer needs more than the first count + 1 ids of one vector: all its rows are equally far.
    first = Window.partitionBy("key").orderBy("id")
    distinct = saved(rows.select("key", "id").distinct().withColumn("_n", F.row_number().over(first))
                     .where(F.col("_n") <= count + 1).groupBy("key").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    of_key = rows.groupBy("key", "size").agg(F.first("vector").alias("vector"), F.max("asks").alias("asks"))
    held = saved(of_key)
    total, asking = held.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    # A few blocks at least, so that small tables are searched by several tasks too.
    blocks, chunks = max(8, -(-total // BLOCK_ROWS)), max(1, -(-asking // BLOCK_ROWS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = held.select("size", "key", "vector", F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int").alias("block"),
                        every(chunks).alias("chunk"))
    queries = held.where("asks").select("size", "key", "vector", every(blocks).alias("block"),
                                        F.pmod(F.xxhash64("key"), F.lit(chunks)).cast("int").alias("chunk"))

    def search(index: pa.Table, queries: pa.Table) -> pa.Table:
        if not index.num_rows or not queries.num_rows:
            return pa.table({"query": pa.array([], pa.int64()), "key": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        found = search_block(_matrix(index["vector"]), _matrix(queries["vector"]), count + 1, trees, share, least)
        keys = index["key"].to_numpy()
        return pa.table({"query": np.repeat(queries["key"].to_numpy(), [len(r) for r, _ in found]),
                         "key": keys[np.concatenate([r for r, _ in found])],
                         "score": np.concatenate([d for _, d in found])})

    groups = ("size", "block", "chunk")
    near = index.groupBy(*groups).cogroup(queries.groupBy(*groups)).applyInArrow(
        search, "query long, key long, score double")
    best = Window.partitionBy("query").orderBy("score", "id")
    near = near.join(distinct, "key").select("query", "score", F.explode("ids").alias("id")) \
        .withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= count + 1)
    asked = rows.where("asks").select(F.col("id").alias("query_id"), F.col("key").alias("query")).distinct()
    rank = Window.partitionBy("query_id", "query").orderBy("score", "id")
    return asked.join(near, "query").where(F.col("id") != F.col("query_id")) \
        .withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= count) \
        .select("query_id", "rank", F.col("id").cast(kind).alias(id_column), "score")
