"""Laws that must hold between stages, and statistical bounds of the approximate jobs."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.compare import duck_rows, normalise
from tripmill.operators import dedupe, profiling, reports
from tripmill.plans import queries as q
from tripmill.plans import reference_sql as sql
from tripmill.plans.flow import TripFlow
from tripmill.operators.expand import repeat_rows
from tripmill.schema import TRIP_KEY, YELLOW_COLUMNS


def rows(df):
    return normalise(df.collect())


@pytest.fixture(scope="module")
def flow(spark, data_root):
    return TripFlow.from_dir(spark, f"{data_root}/odd")


def test_split_is_complete_and_disjoint(flow):
    assert flow.valid.count() + flow.invalid.count() == flow.merged.count()


def test_no_valid_vendor_is_null(flow):
    assert flow.valid.where(F.col("VendorId").isNull()).count() == 0


def test_dedupe_is_idempotent(flow):
    once = flow.deduped
    twice = dedupe.dedupe_trips(once)
    assert rows(once) == rows(twice)


def test_dedupe_does_not_depend_on_partitioning(flow):
    shuffled = flow.valid.repartition(7, F.rand(11))
    assert rows(dedupe.dedupe_trips(shuffled)) == rows(flow.deduped)


def test_dedupe_output_rows_are_valid_rows(flow):
    assert flow.deduped.subtract(flow.valid).count() == 0


def test_discards_are_valid_minus_deduped(flow):
    discards = dedupe.dedupe_discards(flow.valid)
    assert discards.count() == flow.valid.count() - flow.deduped.count()
    assert discards.unionAll(flow.deduped).exceptAll(flow.valid).count() == 0


def test_repeat_rows_expands_large_counts(spark):
    df = spark.createDataFrame([("a", 10001), ("b", 3), ("c", 0)], "k string, n long")
    counts = {r.k: r["count"] for r in repeat_rows(df, "n", chunk=100).groupBy("k").count().collect()}
    assert counts == {"a": 10001, "b": 3}


def test_pickup_totals_equal_vendor_totals(flow):
    p = flow.pickup_stats().agg(F.sum("TotalFares")).first()[0]
    v = flow.vendor_report().agg(F.sum("TotalFares")).first()[0]
    assert math.isclose(p, v, rel_tol=1e-9)


def test_reconciliation_passes(spark, data_root):
    rows = q.gold_reconciliation(spark, f"{data_root}/sf0.01").collect()
    assert len(rows) == 4 and all(r.passed for r in rows)


def test_approx_distinct_keys_within_five_percent(spark, data_root):
    source = f"{data_root}/sf0.01"
    row = q.approx_distinct_trip_keys(spark, source).first()
    _, exact = duck_rows(sql.APPROX_DISTINCT_TRIP_KEYS_SQL, source)
    assert row.valid_rows == exact[0][1]
    assert abs(row.approx_keys - exact[0][0]) <= 0.05 * exact[0][0]


def test_approx_quantiles_rank_error(spark, data_root):
    flow = TripFlow.from_dir(spark, f"{data_root}/sf0.01")
    approx = {r.PickUpLocationId: r for r in profiling.approx_distance_quantiles(flow.deduped).collect()}
    exact = (flow.deduped.where(F.col("TripDistance").isNotNull())
             .groupBy("PickUpLocationId")
             .agg(F.sort_array(F.collect_list(F.col("TripDistance").cast("double"))).alias("d"))
             .collect())
    assert len(exact) == len(approx)
    for r in exact:
        a, d, n = approx[r.PickUpLocationId], r.d, len(r.d)
        assert a.Trips == n
        for value, q_ in ((a.p50, 0.5), (a.p90, 0.9)):
            lo = sum(1 for x in d if x < value)
            hi = sum(1 for x in d if x <= value)
            target = q_ * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_sample_size_and_seed(spark, data_root):
    source = f"{data_root}/sf0.01"
    a = q.sample_trips(spark, source, seed=7)
    b = q.sample_trips(spark, source, seed=7)
    assert rows(a) == rows(b)
    flow = TripFlow.from_dir(spark, source)
    for label, feed in (("yellow", flow.conformed_yellow), ("green", flow.conformed_green)):
        n = feed.count()
        k = a.where(F.col("Feed") == label).count()
        assert abs(k - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1
        assert a.where(F.col("Feed") == label).drop("Feed").exceptAll(feed).count() == 0


def test_preview_rows_are_feed_rows(spark, data_root):
    source = f"{data_root}/sf0.01"
    flow = TripFlow.from_dir(spark, source)
    pv = q.preview_rows(spark, source)
    assert pv.where(F.col("Feed") == "yellow").count() == 10
    assert pv.where(F.col("Feed") == "green").drop("Feed").exceptAll(flow.conformed_green).count() == 0


def test_sampled_estimate(spark, data_root):
    flow = TripFlow.from_dir(spark, f"{data_root}/sf0.1")
    deduped = flow.deduped.cache()
    est = {r.VendorId: r for r in profiling.sampled_vendor_estimate(deduped, 0.1, seed=3).collect()}
    sample = deduped.sample(withReplacement=False, fraction=0.1, seed=3)
    sums = {r.VendorId: r for r in sample.groupBy("VendorId").agg(
        F.sum(F.col("TotalAmount").cast("double")).alias("f"), F.count(F.lit(1)).alias("n")).collect()}
    for vendor, n in ((r.VendorId, r["count"]) for r in deduped.groupBy("VendorId").count().collect()):
        if n < 100:
            continue
        e = est[vendor]
        assert abs(e.EstimatedTrips - n) <= 4 * math.sqrt(0.9 * n / 0.1) + 10
        assert math.isclose(e.EstimatedTotalFares, sums[vendor].f / 0.1, rel_tol=1e-9)
    deduped.unpersist()


def test_top_zones_ranked(spark, data_root):
    rows = q.top_pickup_zones_by_fares(spark, f"{data_root}/sf0.01").collect()
    assert [r.rank for r in rows] == list(range(1, 11))
    fares = [r.TotalFares for r in rows]
    assert fares == sorted(fares, reverse=True)


def test_feed_contract_check(spark, data_root):
    rows = {r.feed: r for r in q.feed_contract_check(spark, f"{data_root}/sf0.01").collect()}
    assert rows["yellow"].columns_match and rows["green"].columns_match
    assert rows["yellow"].missing_columns == [] and rows["green"].extra_columns == []
    renamed = TripFlow.from_dir(spark, f"{data_root}/sf0.001").yellow.withColumnRenamed("VendorID", "vendor")
    r = profiling.feed_contract_check("yellow", renamed, YELLOW_COLUMNS).first()
    assert not r.columns_match and r.missing_columns == ["VendorID"] and r.extra_columns == ["vendor"]


def test_vendor_location_sums_to_vendor_report(flow):
    per = {r.VendorId: r[1] for r in reports.vendor_location_report(flow.deduped)
           .groupBy("VendorId").agg(F.sum("TotalFares")).collect()}
    for r in flow.vendor_report().collect():
        assert math.isclose(per[r.VendorId], r.TotalFares, rel_tol=1e-9)


def test_duplicate_profile_keys_have_two_rows(flow):
    prof = dedupe.duplicate_key_profile(flow.valid_tagged)
    assert prof.where(F.col("rows") < 2).count() == 0
    assert prof.select(*TRIP_KEY).distinct().count() == prof.count()


def test_discovery_samples_and_previews(spark, data_root):
    """The profile comes with a sample of each feed and ten rows of each sample."""
    flow = TripFlow.from_dir(spark, f"{data_root}/sf0.01")
    conformed = [("yellow", flow.conformed_yellow), ("green", flow.conformed_green)]
    found = profiling.discovery_profile(flow.merged_tagged, conformed, seed=5)
    samples = found.samples.cache()
    for label, feed in conformed:
        rows, own = feed.count(), samples.where(F.col("Feed") == label).drop("Feed")
        assert abs(own.count() - rows / 10) < 5 * (0.09 * rows) ** 0.5
        assert own.join(feed, [own[c].eqNullSafe(feed[c]) for c in feed.columns], "left_anti").count() == 0
        assert found.previews.where(F.col("Feed") == label).count() == 10


def test_discovery_of_no_rows(spark, data_root):
    merged = TripFlow.from_dir(spark, f"{data_root}/sf0.001").merged_tagged.limit(0)
    counts = profiling.discovery_profile(merged, [("yellow", merged.drop("Feed"))]).profile.collect()
    assert sorted((r.Stage, r.RowCount) for r in counts) == [(s, 0) for s in ("green", "invalid", "locations", "valid", "vendors", "yellow")]
