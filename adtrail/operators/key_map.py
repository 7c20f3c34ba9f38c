"""Telling which rows have a key from a large set, without moving the rows.

A shuffle join or a window sends every row to the task of its key, also if few rows have
a partner there.  A small map of bits goes to all tasks instead and says for each row
whether its key may be in the set.  Rows that it rules out can stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.session import materialize

# The map has 64 bits for each word.  A fuller map rules out fewer rows, but never a wrong one.
WORDS = 2**20


def _word(key: Column) -> Column:
    return F.pmod(key, F.lit(WORDS)).cast("int")


def _bit(key: Column) -> Column:
    return F.shiftrightunsigned(key, 58).cast("int")


def key_map(hashes: DataFrame) -> DataFrame:
    """The map of the keys whose ``xxhash64`` is in the column ``hash``, stored once."""
    bits = F.bit_or(F.expr("shiftleft(1L, cast(shiftrightunsigned(hash, 58) AS int))"))
    return materialize(hashes.groupBy(_word(F.col("hash")).alias("_word")).agg(bits.alias("_bits")))


def split_by_map(rows: DataFrame, keys: list[str], known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows whose key may be in the map, rows whose key is not)."""
    own = F.xxhash64(*keys)
    marked = rows.withColumn("_word", _word(own)).join(F.broadcast(known), "_word", "left") \
        .withColumn("_in", F.coalesce(F.getbit("_bits", _bit(own)), F.lit(0)) == 1)
    return marked.where("_in").select(*rows.columns), marked.where("NOT _in").select(*rows.columns)


def split_repeated(rows: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """(rows that may share their key with others, rows that have it alone); NULL equals NULL."""
    again = rows.select(F.xxhash64(*keys).alias("hash")).groupBy("hash").count().where("count > 1")
    return split_by_map(rows, keys, key_map(again))
