"""Quoted CSV files read in many small parts against Python's own reader; the rows are made up for the test."""

import csv
import os
import random

import pytest

from adtrail.plans.discovery import FILE_ORDER, profile_feed, read_feed_text
from adtrail.sources.csv_feed import NULL_TEXTS, read_feed_csv
from adtrail.sources.csv_records import csv_records, stays_open
from adtrail.streaming.jobs import ingest_csv_in_pieces, read_batches


@pytest.fixture(params=[50, 700, 10**7])
def part_size(spark, request):
    """Bytes of a file that one task reads."""
    before = {c: spark.conf.get(c) for c in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(request.param))
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield request.param
    for name, value in before.items():
        spark.conf.set(name, value)


def _made_up(rand, line_end):
    def field():
        kind = rand.random()
        text = "".join(rand.choice(["a", "é", " ", "7", ",", '"', "\n", "\n\n"]) for _ in range(rand.randrange(12)))
        if kind < 0.02:
            text = "line\n" * 60
        if kind < 0.6:
            return '"' + text.replace('"', '""') + '"'
        # A quote inside an unquoted field stands for itself.
        return rand.choice(["", "007", ' 5" tv', "NaN", "x y ", "n\"a"])
    rows = [",".join(field() for _ in range(rand.choice([3, 3, 3, 2, 1]))) for _ in range(150)]
    return line_end.join(["ID,\"Long\nname\",C", *rows]) + rand.choice(["", line_end])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_many_tasks_read_what_one_reads(spark, scratch, part_size, line_end):
    rand = random.Random(part_size)
    expected = []
    for name in ("one.csv", "two+b.csv"):
        with open(f"{scratch}/{name}", "w", encoding="utf-8", newline="") as file:
            file.write(_made_up(rand, line_end))
        with open(f"{scratch}/{name}", encoding="utf-8", newline="") as file:
            rows = [r for r in csv.reader(file) if r][1:]
        expected += [(*[None if v in NULL_TEXTS else v for v in r + [""] * (3 - len(r))], "now", name) for r in rows]
    found = read_feed_csv(spark, scratch, "now")
    assert found.columns == ["ID", "Long\nname", "C", "ingested_at", "file_source_name"]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected))
    if part_size == 50:
        assert csv_records(spark, scratch).rdd.getNumPartitions() > 50


def test_lines_tell_whether_a_quote_is_open():
    assert stays_open('1,"a', False) and stays_open("b", True) and stays_open('b""', True) and stays_open('x",1,"', True)
    assert not stays_open('1,5" tv', False) and not stays_open('b"', True) and not stays_open('"a""b","",', False)
    assert not stays_open('"' + '""x' * 200_000 + '"', False)


def test_discovery_reads_a_file_by_many_tasks_in_file_order(spark, scratch, part_size):
    with open(f"{scratch}/feed.csv", "w") as file:
        file.write("A,B,C\n,1,x\n" + '"{""v"":\n1}",2,\n' + "plain,3,x\n" * 400)
    rows = read_feed_text(spark, f"{scratch}/feed.csv")
    assert [r.B for r in rows.orderBy(FILE_ORDER).limit(3).collect()] == ["1", "2", "3"]
    if part_size == 50:
        assert rows.rdd.getNumPartitions() > 50
    found = {r.column_name: tuple(r)[1:] for r in profile_feed(rows, FILE_ORDER).collect()}
    assert found == {"A": ("string", True, True), "B": ("bigint", False, False), "C": ("string", True, False)}


def test_batches_take_files_that_come_in_parts(spark, scratch):
    for name, text in {"one.csv/part-0.csv": 'ID,T\n1,"a\nb"\n', "one.csv/part-1.csv": "ID,T\n2,NaN\n", "two.csv": "T,ID\nc,3\n"}.items():
        os.makedirs(os.path.dirname(f"{scratch}/in/{name}"), exist_ok=True)
        with open(f"{scratch}/in/{name}", "w") as file:
            file.write(text)
    for _ in range(2):
        ingest_csv_in_pieces(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/progress", "now")
    found = read_batches(spark, f"{scratch}/out").select("id", "t", "ingested_at", "file_source_name")
    assert sorted(map(tuple, found.collect())) == [("1", "a\nb", "now", "one.csv"), ("2", None, "now", "one.csv"), ("3", "c", "now", "two.csv")]
