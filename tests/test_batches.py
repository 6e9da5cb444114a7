import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from strata.plans import batches
from strata.sources.tables import Lake
from tests.oracle import assert_same, spark_rows

CASES = [
    ("run_land_raw_batch", "LAND_RAW_BATCH_SQL"),
    ("run_run_daily_batches", "RUN_DAILY_BATCHES_SQL"),
    ("run_merge_order_batches", "MERGE_ORDER_BATCHES_SQL"),
    ("run_refresh_revenue_summary", "REFRESH_REVENUE_SUMMARY_SQL"),
]


@pytest.mark.parametrize("fn,sql", CASES)
def test_batches_match_sql(spark, odd_root, fn, sql):
    assert_same(getattr(batches, fn)(spark, odd_root), odd_root, getattr(batches, sql))


def test_landing_a_batch_twice_changes_nothing(spark, data_root):
    lake = Lake(spark, data_root)
    raw = tempfile.mkdtemp(prefix="strata-raw-")
    deliveries = {e: lake.table(t) for e, t in batches.ENTITIES.items()}
    dates = sorted(r[0] for r in batches.batch_dates(lake).collect())[:2]
    for d in dates:
        batches.land_batch(deliveries, raw, d)
    before = sorted(spark_rows(batches.read_raw(spark, raw, "orders")), key=str)
    batches.land_batch(deliveries, raw, dates[0])
    after = sorted(spark_rows(batches.read_raw(spark, raw, "orders")), key=str)
    assert before == after


def test_daily_runner_matches_closed_form_and_resumes(spark, data_root):
    lake = Lake(spark, data_root)
    dates = sorted(r[0] for r in batches.batch_dates(lake).collect())[:3]
    work = tempfile.mkdtemp(prefix="strata-daily-")
    runner = batches.DailyBatchRunner(spark, data_root, work)
    runner.run(dates[:2])
    log = runner.run(dates)
    assert sorted(r.batch_date for r in log.collect()) == dates
    want = batches.batch_totals(lake).filter(F.col("batch_date").isin(*dates))
    assert sorted(spark_rows(log.select(*want.columns))) == sorted(spark_rows(want))


def test_delivery_merges_equal_one_plan(spark, data_root):
    raw = Lake(spark, data_root).order_lines
    order = batches.delivery_order(raw)[:6]
    work = tempfile.mkdtemp(prefix="strata-merge-")
    merger = batches.DeliveryMerger(spark, work)
    merger.apply(raw, order)
    merger.apply(raw, order[:3])
    subset = raw.join(spark.createDataFrame(order, "_source_file string, _ingest_ts timestamp"),
                      ["_source_file", "_ingest_ts"], "left_semi")
    got = sorted(spark_rows(merger.target()))
    want = sorted(spark_rows(batches.merge_all_deliveries(None, subset)))
    assert got == want


def test_repeated_keys_are_rejected(spark, data_root):
    raw = Lake(spark, data_root).order_lines.limit(1)
    rows = batches.delivery_rows(raw)
    with pytest.raises(batches.MergeSourceError):
        batches.merge_delivery(None, rows.unionByName(rows))


def test_summary_refresh_equals_recompute(spark, data_root):
    raw = Lake(spark, data_root).order_lines
    order = batches.delivery_order(raw)[:5]
    ref = batches.SummaryRefresher(spark)
    for source_file, ts in order:
        ref.apply(raw.filter((F.col("_source_file") == source_file) & (F.col("_ingest_ts") == F.lit(ts))))
    subset = raw.join(spark.createDataFrame(order, "_source_file string, _ingest_ts timestamp"),
                      ["_source_file", "_ingest_ts"], "left_semi")
    want = batches.revenue_summary(batches.merge_all_deliveries(None, subset))
    assert sorted(spark_rows(ref.summary.select(*want.columns)), key=str) == sorted(spark_rows(want), key=str)


def test_config_loads_are_incremental(spark, data_root):
    work = tempfile.mkdtemp(prefix="strata-config-")
    loader = batches.ConfigLoader(spark, work)
    first = {r.source: r for r in loader.run(Lake(spark, data_root)).collect()}
    second = {r.source: r for r in loader.run(Lake(spark, data_root)).collect()}
    for source, time in (("order_lines", "_ingest_ts"), ("account_changes", "committed_at")):
        rows = Lake(spark, data_root).table(source)
        assert second[source].rows_read == rows.filter(F.col(time) == rows.agg(F.max(time)).first()[0]).count()
        assert second[source].rows_written == first[source].rows_written
    assert second["order_lines"].rows_written == first["order_lines"].rows_written
    assert second["customer_feed"].rows_read == first["customer_feed"].rows_read


def test_config_load_takes_late_rows_and_hides_deletions(spark, tmp_path):
    """Invented account changes; a deletion committed before the change it follows, and a late row with the time of the mark."""
    day = dt.datetime(2026, 1, 1)
    schema = "account_id long, seq long, load_id int, op string, committed_at timestamp"
    rows = [(1, 1, 1, "I", day), (2, 5, 1, "D", day), (2, 4, 1, "U", day + dt.timedelta(1)), (3, 6, 2, "I", day + dt.timedelta(1))]
    loader, spec = batches.ConfigLoader(spark, str(tmp_path / "work")), next(s for s in batches.CONTROL if s.source == "account_changes")
    for run, (until, live) in enumerate([(3, {1}), (4, {1, 3})], 1):
        spark.createDataFrame(rows[:until], schema).write.mode("overwrite").parquet(str(tmp_path / "account_changes.parquet"))
        loader.load(Lake(spark, str(tmp_path)), spec)
        assert {r.account_id for r in loader.table(spec, run).collect()} == live


def test_reapplied_old_delivery_changes_nothing(spark):
    old, new = [], []
    for rows, hour, amount in ((old, 1, 5), (new, 2, 7)):
        rows.append(("O1", 1, dt.date(2026, 1, 1), "C1", "P1", 1, amount, "EAST", dt.datetime(2026, 1, 1, hour), f"f{hour}", "2026-01-01"))
    old, new = (spark.createDataFrame(rows, "order_id string, order_line_id int, order_date date, customer_id string, product_id string, quantity int, "
                                      "amount int, region string, _ingest_ts timestamp, _source_file string, _batch_date string") for rows in (old, new))
    target = batches.merge_delivery(batches.merge_delivery(old, new), old)
    assert [r.amount for r in target.collect()] == [7]
