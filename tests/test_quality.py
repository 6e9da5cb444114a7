import pytest
from pyspark.sql import functions as F

from strata.operators.quality import ExpectationFailed, enforce
from strata.plans import quality
from strata.sources.tables import Lake
from tests.oracle import assert_same

CASES = [
    ("run_quarantine_report", "QUARANTINE_REPORT_SQL"),
    ("run_expectations_report", "EXPECTATIONS_REPORT_SQL"),
    ("run_load_profile", "LOAD_PROFILE_SQL"),
    ("run_duplicate_key_report", "DUPLICATE_KEY_REPORT_SQL"),
    ("run_freshness_check", "FRESHNESS_CHECK_SQL"),
    ("run_volume_check", "VOLUME_CHECK_SQL"),
    ("run_sensitive_data_scan", "SENSITIVE_DATA_SCAN_SQL"),
    ("run_job_run_health", "JOB_RUN_HEALTH_SQL"),
    ("run_reconcile_layer_totals", "RECONCILE_LAYER_TOTALS_SQL"),
]


@pytest.mark.parametrize("fn,sql", CASES)
def test_quality_matches_sql(spark, odd_root, fn, sql):
    assert_same(getattr(quality, fn)(spark, odd_root), odd_root, getattr(quality, sql))


def test_partitioned_copy_is_proven_equal(spark, data_root):
    proof = quality.run_convert_to_partitioned_copy(spark, data_root)
    assert proof.filter(~F.col("equal")).count() == 0
    raw = Lake(spark, data_root).order_lines
    assert proof.agg(F.sum("copy_rows")).first()[0] == raw.count()


def test_compaction_keeps_rows(spark, data_root):
    src = Lake(spark, data_root).order_events
    out = quality.run_compact_small_files(spark, data_root)
    assert out.columns == src.columns
    assert out.exceptAll(src).count() == 0 and src.exceptAll(out).count() == 0


def test_erasure_leaves_nothing(spark, data_root):
    rows = {r.layer: r for r in quality.run_erase_customers(spark, data_root).collect()}
    assert set(rows) == {"raw_orders", "raw_customers", "clean_orders", "clean_customers", "dim_customer",
                         "fact_sales"}
    assert all(r.rows_remaining == 0 for r in rows.values())
    assert rows["raw_orders"].rows_removed > 0


def _small_lake(spark, root, orders, customers):
    """Made-up deliveries: (order, customer, ingest minute) and (customer, city, batch date), all lines of one product."""
    at = "timestamp'2026-03-05 06:00:00'"
    spark.createDataFrame(orders, "order_id string, customer_id string, minute int").selectExpr(
        "order_id", "1 AS order_line_id", "date'2026-03-04' AS order_date", "customer_id", "'P1' AS product_id", "2 AS quantity",
        "CAST(5 AS DECIMAL(12,2)) AS amount", "'EAST' AS region", f"{at} + make_interval(0, 0, 0, 0, 0, minute) AS _ingest_ts",
        "'orders.csv' AS _source_file", "'2026-03-05' AS _batch_date").write.parquet(f"{root}/order_lines.parquet")
    spark.createDataFrame(customers, "customer_id string, city string, _batch_date string").selectExpr(
        "customer_id", "'Ann' AS name", "city", "'EAST' AS region", "CAST(NULL AS STRING) AS email", f"{at} AS _ingest_ts",
        "'customers.csv' AS _source_file", "_batch_date").write.parquet(f"{root}/customer_feed.parquet")
    spark.range(1).selectExpr("'P1' AS product_id", "'Tea' AS product_name", "'Food' AS category", "CAST(3 AS DECIMAL(12,2)) AS unit_price",
                              f"{at} AS _ingest_ts", "'products.csv' AS _source_file", "'2026-03-01' AS _batch_date").write.parquet(f"{root}/product_feed.parquet")
    return Lake(spark, str(root))


def test_erasure_counts_odd_rows_while_it_writes(spark, tmp_path, monkeypatch):
    orders = [("O1", "C03", 0), ("O1", "C03", 0), ("O2", "C04", 0), ("O2", "C03", 1), ("O3", None, 0), ("O4", "X03", 0), ("O5", "C04", 0)]
    customers = [("C03", "Oslo", "2026-03-01"), ("C03", "Rome", "2026-03-02"), ("C03", "Rome", "2026-03-02"), ("C04", None, "2026-03-01"), (None, "Bonn", "2026-03-01")]
    lake = _small_lake(spark, tmp_path, orders, customers)
    counted, count = [], type(spark.range(1)).count
    monkeypatch.setattr(type(spark.range(1)), "count", lambda df: counted.extend(df.inputFiles()) or count(df))
    rows = quality.erase(spark, lake, quality.ends_with_03, f"{tmp_path}/erased").collect()
    assert sorted(map(tuple, rows)) == [("clean_customers", 1, 0), ("clean_orders", 3, 0), ("dim_customer", 2, 0), ("fact_sales", 3, 0),
                                        ("raw_customers", 3, 0), ("raw_orders", 4, 0)]
    assert counted and all("/erased/" in file for file in counted)
    kept = {r.order_id: r for r in spark.read.parquet(f"{tmp_path}/erased/fact_sales").collect()}
    assert set(kept) == {"O3", "O5"} and kept["O3"].customer_key is None and kept["O5"].customer_key is not None


def test_erasure_of_empty_layers(spark, tmp_path):
    rows = quality.erase(spark, _small_lake(spark, tmp_path, [], []), quality.ends_with_03, f"{tmp_path}/erased").collect()
    assert len(rows) == 6 and all((r.rows_removed, r.rows_remaining) == (0, 0) for r in rows)


def test_rows_with_keys(spark):
    rows = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "k long")
    assert quality.rows_with_keys(rows, spark.createDataFrame([(1,), (1,), (3,), (None,)], "k long"), "k") == 3
    assert quality.rows_with_keys(rows, spark.createDataFrame([], "k long"), "k") == 0


def test_fail_expectation_raises_before_write(spark):
    df = spark.createDataFrame([(None, 1, 1.0)], "order_id string, order_line_id int, amount double")
    exps = [quality.Expectation("order_key_present", "fail", F.col("order_id").isNotNull())]
    with pytest.raises(ExpectationFailed):
        enforce(df, exps)


def test_bad_row_ratios_add_up_to_the_quarantine(spark, odd_root):
    raw = Lake(spark, odd_root).order_lines
    ratios = quality.bad_ratio_per_batch(raw).collect()
    assert sum(r.bad_rows for r in ratios) == quality.quarantine_report(raw).count()
    assert sum(r.rows for r in ratios) == raw.count() and all(abs(r.bad_ratio * r.rows - r.bad_rows) < 1e-6 for r in ratios)
