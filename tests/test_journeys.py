"""Removal effects equal a walk through each member's events and one solved chain per removed campaign."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

import adtrail.jobs as jobs
from adtrail.operators.journeys import campaign_removal_effects
from tests.conftest import data_folder

EXPOSURES = "member_token string, impression_id string, exposure_timestamp timestamp_ntz, campaign_id string"
PURCHASES = "member_token string, transaction_token string, item_scan_timestamp timestamp_ntz"


def _chance(steps, removed):
    """The chance of an order from the start when steps into ``removed`` lead nowhere."""
    states = sorted({a for a, _ in steps}, key=repr)
    total = Counter()
    for (a, _), n in steps.items():
        total[a] += n
    m, r = np.eye(len(states)), np.zeros(len(states))
    for (a, b), n in steps.items():
        if b == "order":
            r[states.index(a)] += n / total[a]
        elif b != "none" and b != removed:
            m[states.index(a), states.index(b)] -= n / total[a]
    return np.linalg.solve(m, r)[states.index("start")]


def _expected(exposures, purchases):
    orders = {}
    for p in purchases:
        if None not in (p.member_token, p.transaction_token, p.item_scan_timestamp):
            key = (p.member_token, p.transaction_token)
            orders[key] = min(orders.get(key, p.item_scan_timestamp), p.item_scan_timestamp)
    events = defaultdict(set)
    for e in exposures:
        if None not in (e.member_token, e.exposure_timestamp):
            events[e.member_token].add((e.exposure_timestamp, 0, e.impression_id, (e.campaign_id,)))
    for (member, order), t in orders.items():
        events[member].add((t, 1, order, ()))
    journeys = []
    for of_member in events.values():
        run, last = [], None
        for t, is_order, _, campaign in sorted(of_member, key=lambda e: e[:3]):
            if run and t - last > timedelta(days=14):
                journeys.append((run, "none"))
                run = []
            if is_order and run:
                journeys.append((run, "order"))
                run = []
            elif not is_order:
                run = [*run, campaign]
            last = t
        if run:
            journeys.append((run, "none"))
    steps, holding = Counter(), Counter()
    for run, end in journeys:
        steps.update(zip(["start", *run], [*run, end]))
        holding.update(set(run))
    if not journeys:
        return {}
    whole, converted = _chance(steps, None), sum(end == "order" for _, end in journeys)
    if not converted:
        return {c[0]: (n, None, None) for c, n in holding.items()}
    effect = {c: 1 - _chance(steps, c) / whole for c in holding}
    return {c[0]: (n, effect[c], converted * effect[c] / sum(effect.values())) for c, n in holding.items()}


def _same(got, expected):
    got = {r.campaign_id: tuple(r)[1:] for r in got.collect()}
    assert got.keys() == expected.keys()
    for campaign, values in expected.items():
        assert got[campaign] == pytest.approx(values, abs=1e-9), campaign


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_effects_on_whole_feeds(spark, name):
    m = jobs.model(spark, data_folder(name))
    expected = _expected(m.touch_exposures.collect(), m.silver("purchases").collect())
    assert expected
    _same(jobs.campaign_removal_effects(spark, data_folder(name)), expected)


def _at(day, hour=0):
    return datetime(2026, 3, 1) + timedelta(days=day, hours=hour)


@pytest.mark.parametrize("block", [2, 3, 500])
def test_loops_gaps_ties_and_long_journeys_over_blocks(spark, block):
    # Made up: one member sees two campaigns in turn, again and again, and some orders follow.
    seen = [("busy", f"i{n:03d}", _at(n // 2), ("a", "a", "b", None)[n % 4]) for n in range(60)]
    seen += [("gap", "x", _at(0), "a"), ("gap", "y", _at(14), "b"), ("gap", "z", _at(29), "c"), ("gap", "z", _at(29), "c"),
             ("tie", "p", _at(3), "c"), ("late", "q", _at(0), "d"), (None, "r", _at(0), "e"), ("untimed", "s", None, "e")]
    bought = [("busy", "t1", _at(9, 5)), ("busy", "t1", _at(20)), ("busy", "t2", _at(9, 6)), ("gap", "t3", _at(30)),
              ("tie", "t4", _at(3)), ("late", "t5", _at(15)), ("late", None, _at(1)), (None, "t6", _at(1)), ("busy", "t7", None)]
    exposures, purchases = spark.createDataFrame(seen, EXPOSURES), spark.createDataFrame(bought, PURCHASES)
    _same(campaign_removal_effects(exposures, purchases, block_events=block), _expected(exposures.collect(), purchases.collect()))


def test_without_orders_or_exposures(spark):
    exposures = spark.createDataFrame([("m", "i", _at(0), "a"), ("m", "j", _at(1), "a")], EXPOSURES)
    none = spark.createDataFrame([], PURCHASES)
    assert [tuple(r) for r in campaign_removal_effects(exposures, none).collect()] == [("a", 1, None, None)]
    assert campaign_removal_effects(exposures.limit(0), none).collect() == []
