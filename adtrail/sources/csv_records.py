"""Records of large quoted CSV files, read by many tasks.

A quoted field may hold line breaks, so a task that starts in the middle of a file can't
tell whether its first line begins a record.  Every task therefore first finds out how
its part would end in both cases, inside quotes or outside.  From these two answers per
part follows, in file order, how each part really starts.  Then every task cuts its own
lines into records, and only those that cross from one part into the next are put together
afterwards.

Quotes follow the usual rules: they count at the start of a field only, and are doubled
inside one.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtrail.session import materialize

_FIELD = r'(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+|)'
_REST = rf"(?:,{_FIELD})*+\Z"
_CLOSED = re.compile(rf"{_FIELD}{_REST}")
_CLOSED_AFTER_QUOTES = re.compile(rf'(?:[^"]++|"")*+"[^,]*+{_REST}')


def stays_open(line: str, inside: bool) -> bool:
    """Whether a quoted field is still open at the end of ``line``, which starts inside one or not."""
    if '"' not in line:
        return inside
    return not (_CLOSED_AFTER_QUOTES if inside else _CLOSED).match(line)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, list[str], pa.RecordBatch]]:
    """(file, start, lines, rows) for the rows of each part in a batch, in order."""
    for rows in batches:
        files, starts = rows.column("file").to_pylist(), rows.column("start").to_pylist()
        lines, first = rows.column("value").to_pylist(), 0
        for place in range(1, len(lines) + 1):
            if place == len(lines) or (files[place], starts[place]) != (files[first], starts[first]):
                yield files[first], starts[first], lines[first:place], rows.slice(first, place - first)
                first = place


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines to (file, start, outside, inside): whether the part ends open if it starts outside or inside quotes."""
    found: dict[tuple[str, int], tuple[bool, bool]] = {}
    for file, start, lines, _ in _parts(batches):
        outside, inside = found.get((file, start), (False, True))
        for line in lines:
            if '"' in line:
                outside, inside = stays_open(line, outside), stays_open(line, inside)
        found[file, start] = outside, inside
    yield pa.RecordBatch.from_pylist(
        [{"file": f, "start": s, "outside": o, "inside": i} for (f, s), (o, i) in found.items()],
        pa.schema([("file", pa.string()), ("start", pa.int64()), ("outside", pa.bool_()), ("inside", pa.bool_())]))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines to (file, start, line, first, kind, record); ``first`` marks the first record of a file.

    ``line`` is the place in the part where the record begins.

    Kinds: whole; open, a record that goes on in the next part; more, what a part adds to
    the record before it; last, the end of such a record.
    """
    types = pa.schema([("file", pa.string()), ("start", pa.int64()), ("line", pa.int64()), ("first", pa.bool_()),
                       ("kind", pa.string()), ("record", pa.string())])
    part, held, inside, continued, first, taken_lines = None, [], False, False, False, 0

    def taken(kind: str) -> dict:
        nonlocal taken_lines
        record = {"file": part[0], "start": part[1], "line": taken_lines, "first": first, "kind": kind, "record": "\n".join(held)}
        taken_lines += len(held)
        held.clear()
        return record
    for file, start, lines, rows in _parts(batches):
        done = []
        if part != (file, start):
            if held:
                done.append(taken("more" if continued else "open"))
            inside = rows.column("open")[0].as_py()
            part, continued, first, taken_lines = (file, start), inside, start == 0, 0
        for line in lines:
            held.append(line)
            inside = stays_open(line, inside)
            if not inside:
                done.append(taken("last" if continued else "whole"))
                continued = first = False
        yield pa.RecordBatch.from_pylist(done, types)
    if held:
        yield pa.RecordBatch.from_pylist([taken("more" if continued else "open")], types)


_CUT = "file string, start long, line long, first boolean, kind string, record string"
# Files are cut into parts at any line, and a folder's files may lie in folders of their own.
TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def csv_lines(text: DataFrame) -> DataFrame:
    """(value, file, start): the lines of text files read with ``TEXT_OPTIONS``, as a table or a stream."""
    return text.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records in a file or a folder of files; see ``records_of_lines``."""
    return records_of_lines(csv_lines(spark.read.options(**TEXT_OPTIONS).text(path)))


def records_of_lines(lines: DataFrame) -> DataFrame:
    """(file, start, line, first, record): the text of every record in ``csv_lines``.

    ``first`` marks the first record of its file, the header.  Within a file, records
    follow each other by ``start`` and ``line``.  Line ends are kept inside quotes and
    dropped behind a record; empty lines are no records.
    """
    ends = lines.mapInArrow(_ends, "file string, start long, outside boolean, inside boolean")
    # A part keeps the state it starts in, or turns it over, or ends the same way in both cases.
    order = Window.partitionBy("file").orderBy("start")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    opened = (F.coalesce(F.last("fixed", True).over(before), F.lit(0)) + F.coalesce(F.sum("turns").over(before), F.lit(0))) % 2 == 1
    # One row for each part of a file, so this is small.
    parts = materialize(
        ends.withColumn("turns", (F.col("outside") & ~F.col("inside")).cast("int"))
        .withColumn("fixed", F.when(F.col("outside") == F.col("inside"), (F.col("outside").cast("int") + F.sum("turns").over(order)) % 2))
        .withColumn("open", opened).withColumn("ends_open", F.when(F.col("open"), F.col("inside")).otherwise(F.col("outside")))
        .select("file", "start", "open", "ends_open"))

    def cut(some: DataFrame) -> DataFrame:
        return lines.join(F.broadcast(some.drop("ends_open")), ["file", "start"]) \
            .select("value", "file", "start", "open").mapInArrow(_cut, _CUT)
    whole = cut(parts).where("kind = 'whole'").select("file", "start", "line", "first", "record")
    # Records that cross parts: an open one, those parts that it fills, and its end.
    pieces = cut(parts.where("open OR ends_open")).where("kind <> 'whole'")
    place = F.struct("start", (F.col("kind") == "open").alias("opens"), "record")
    number = F.count(F.when(F.col("kind") == "open", 1)).over(Window.partitionBy("file").orderBy("start", F.col("kind") == "open"))
    crossing = pieces.withColumn("number", number).groupBy("file", "number").agg(
        F.min(F.struct("start", "line")).alias("begin"), F.bool_or("first").alias("first"),
        F.array_join(F.transform(F.sort_array(F.collect_list(place)), lambda p: p["record"]), "\n").alias("record"))
    return whole.unionByName(crossing.select("file", "begin.start", "begin.line", "first", "record")) \
        .withColumn("record", F.regexp_replace("record", r"\r\z", "")).where("record <> ''")


def header_names(record: str) -> list[str]:
    """The column names in a header record."""
    return next(csv.reader([record.lstrip("\ufeff")]), [])
