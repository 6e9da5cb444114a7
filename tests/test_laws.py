"""Laws the jobs promise, checked on the odd tables (NULLs, repeats, repeated keys)."""

from pyspark.sql import functions as F

from strata.operators.quality import passes_all
from strata.plans import clean, quality, reports, star
from strata.sources.tables import Lake


def test_fact_keeps_clean_row_count_and_totals(spark, odd_root):
    s = star.Star(spark, odd_root)
    fact = s.fact()
    c = s.clean_lines.agg(F.count(F.lit(1)), F.sum("quantity"), F.sum("amount")).first()
    f = fact.agg(F.count(F.lit(1)), F.sum("quantity"), F.sum("amount")).first()
    assert tuple(c) == tuple(f)
    assert fact.groupBy("order_id", "order_line_id").count().filter("count > 1").count() == 0


def test_quarantine_and_passing_rows_make_up_the_raw_rows(spark, odd_root):
    raw = Lake(spark, odd_root).order_lines
    bad = quality.quarantine_report(raw).count()
    good = clean.normalize_orders(raw).filter(passes_all(clean.order_rules())).count()
    assert bad + good == raw.count()


def test_clean_keys_are_unique_and_values_valid(spark, odd_root):
    cl = clean.run_clean_order_lines(spark, odd_root)
    assert cl.groupBy("order_id", "order_line_id").count().filter("count > 1").count() == 0
    assert cl.filter(F.col("amount").isNull() | (F.col("amount") < 0) | F.col("quantity").isNull()
                     | (F.col("quantity") < 0)).count() == 0


def test_region_shares_add_up(spark, odd_root):
    shares = reports.run_category_share_of_region(spark, odd_root)
    sums = shares.filter(F.col("region_revenue") != 0).groupBy("region").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in sums)


def test_pivot_columns_add_up_to_month_total(spark, odd_root):
    p = reports.run_monthly_revenue_by_region_pivot(spark, odd_root)
    total = clean.run_clean_order_lines(spark, odd_root).groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.sum("amount").alias("t"))
    j = p.join(total, "month")
    cols = ["east", "west", "north", "south", "central", "other_regions"]
    assert j.filter(sum(F.col(c) for c in cols) != F.col("t")).count() == 0


def test_versions_never_overlap_and_one_is_current(spark, odd_root):
    v = star.run_dim_customer_scd2(spark, odd_root)
    assert v.groupBy("customer_id").agg(F.count_if("is_current").alias("c")).filter("c != 1").count() == 0
    assert star.interval_problems(v).count() == 0
