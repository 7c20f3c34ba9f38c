"""The as-of lookup against a brute-force scan (random rows made up for the test)."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from adtrail.operators.asof import asof_scan

BASE = dt.datetime(2026, 3, 1)


def _data(seed):
    rnd = random.Random(seed)
    markers = []
    for i in range(600):
        key = "hot" if i % 2 == 0 else f"k{rnd.randint(0, 8)}"
        t = BASE + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 20))
        markers.append((key, t, f"m{rnd.randint(0, 999):03d}"))
    probes = []
    for j in range(200):
        key = rnd.choice(["hot", "k1", "k2", "k9", "zz"])
        if rnd.random() < 0.2:
            t = rnd.choice(markers)[1]  # exactly on a marker instant
        else:
            t = BASE + dt.timedelta(minutes=rnd.randint(-600, 60 * 24 * 21))
        probes.append((f"p{j}", key, t))
    return markers, probes


def _brute(markers, probes, inclusive, forward):
    out = {}
    for pid, key, t in probes:
        def ok(mt):
            if forward:
                return mt >= t if inclusive else mt > t
            return mt <= t if inclusive else mt < t
        cands = [(mt, p) for k, mt, p in markers if k == key and ok(mt)]
        count = len(cands)
        if not cands:
            out[pid] = (None, None, count)
            continue
        best = min(cands) if forward else max(cands)
        out[pid] = (best[0], best[1], count)
    return out


@pytest.mark.parametrize("cell_rows", [2, 50, 100_000])
@pytest.mark.parametrize("inclusive,forward", [(True, False), (False, False), (True, True)])
def test_asof_matches_brute_force(spark, cell_rows, inclusive, forward):
    markers, probes = _data(cell_rows + 3 * inclusive + forward)
    m = spark.createDataFrame(markers, "k string, t timestamp_ntz, p string").repartition(5)
    p = spark.createDataFrame(probes, "id string, k string, pt timestamp_ntz").repartition(3)
    got = asof_scan(m, p, key="k", marker_time="t", payload=["p"], probe_time="pt",
                    probe_columns=["id"], inclusive=inclusive,
                    direction="forward" if forward else "backward",
                    weights=None if forward else {"marker_weight": F.lit(1)}, cell_rows=cell_rows).collect()
    expected = _brute(markers, probes, inclusive, forward)
    assert len(got) == len(probes)
    for r in got:
        t, payload, count = expected[r.id]
        if r.marker is None:
            assert t is None
        else:
            assert (r.marker.t, r.marker.p) == (t, payload)
        if not forward:
            assert r.marker_weight == count


def test_one_busy_hour_is_spread_over_tasks(spark, all_tasks):
    """A key with all its markers within one hour, half of them at one instant."""
    rnd = random.Random(3)
    markers = [("kiosk", BASE + dt.timedelta(seconds=rnd.choice([1800, rnd.randint(0, 3599)])), f"m{n:04d}") for n in range(2000)]
    probes = [(f"p{n}", "kiosk", BASE + dt.timedelta(seconds=rnd.choice([1800, rnd.randint(-60, 3700)]))) for n in range(300)]
    m = spark.createDataFrame(markers, "k string, t timestamp_ntz, p string").repartition(5)
    p = spark.createDataFrame(probes, "id string, k string, pt timestamp_ntz").repartition(3)
    found = asof_scan(m, p, key="k", marker_time="t", payload=["p"], probe_time="pt", probe_columns=["id"],
                      weights={"marker_weight": F.lit(1)}, cell_rows=100)
    expected = _brute(markers, probes, True, False)
    rows = found.withColumn("task", F.spark_partition_id()).collect()
    assert {r.id: (r.marker and r.marker.t, r.marker and r.marker.p, r.marker_weight) for r in rows} == expected
    assert len({r.task for r in rows}) >= 4
