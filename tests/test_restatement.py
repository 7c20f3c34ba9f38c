"""Stored attribution follows a later identity load and equals a full rebuild."""

import pytest
from pyspark.sql import functions as F

import adtrail.jobs as jobs
from adtrail.plans.model import Model
from adtrail.plans.restatement import AttributionByMember, apply_identity_load, start_attribution
from adtrail.sources.tables import TableStore, read_raw_tables
from tests.conftest import data_folder, normalize


def _later(spark, folder):
    raw = read_raw_tables(spark, folder)
    return raw | {n: read_raw_tables(spark, folder, (f"{n}_next",))[f"{n}_next"] for n in jobs.IDENTITY_FEEDS}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_restated_attribution_equals_a_rebuild(spark, scratch, name):
    folder, store = data_folder(name), TableStore(scratch)
    report = jobs.restate_attribution_after_identity_load(spark, folder, store)
    before = {r.purchase_line_item_id: r for r in Model(read_raw_tables(spark, folder)).credited_lines.collect()}
    later = Model(_later(spark, folder))
    rebuilt = later.credited_lines.collect()
    after = {r.purchase_line_item_id: r for r in rebuilt}
    state = AttributionByMember(store)
    assert normalize(state.read(spark).select(*later.credited_lines.columns).collect()) == normalize(rebuilt)

    expected = set()
    for line in before.keys() | after.keys():
        old, new = before.get(line), after.get(line)
        if old is None or new is None or old.impression_id != new.impression_id:
            expected.add((line, "gained" if old is None else "lost" if new is None else "moved", (old or new).total_sales_amount,
                          old and old.impression_id, old and old.campaign_id, new and new.impression_id, new and new.campaign_id))
    assert expected and {tuple(r) for r in report.collect()} == expected

    updates = state.credited.updates(spark)
    again = apply_identity_load(state, later.silver("impressions"), later.silver("purchases"), later.resolution_map)
    assert again.count() == 0 and state.credited.updates(spark) == updates


def test_a_small_load_rewrites_few_buckets(spark, scratch):
    raw = read_raw_tables(spark, data_folder("sf0.001"))
    now = Model(raw)
    state = AttributionByMember(TableStore(scratch))
    start_attribution(state, now.silver("impressions"), now.silver("purchases"), now.resolution_map)
    # One member who was credited leaves the bridge.
    member = state.read(spark).groupBy("member_token").count().orderBy("count", "member_token").first()[0]
    bridge = raw["member_proxy"].where(~F.col("member_token").eqNullSafe(F.lit(member)))
    later = Model(raw | {"member_proxy": bridge})
    report = apply_identity_load(state, now.silver("impressions"), now.silver("purchases"), later.resolution_map).collect()
    assert report and {r.change for r in report} <= {"lost", "gained", "moved"}
    updates = state.credited.updates(spark)
    assert sum(n > 1 for n in updates.values()) < 10 < len(updates)
    assert normalize(state.read(spark).select(*later.credited_lines.columns).collect()) == normalize(later.credited_lines.collect())
