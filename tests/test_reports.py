import pytest
from pyspark.sql import functions as F

from strata.plans import reports
from tests.oracle import assert_same

CASES = [
    ("run_revenue_rollup", "REVENUE_ROLLUP_SQL"),
    ("run_monthly_revenue_by_region_pivot", "MONTHLY_REVENUE_BY_REGION_PIVOT_SQL"),
    ("run_amount_percentiles_by_category", "AMOUNT_PERCENTILES_BY_CATEGORY_SQL"),
    ("run_top_products_per_category", "TOP_PRODUCTS_PER_CATEGORY_SQL"),
    ("run_customer_running_revenue", "CUSTOMER_RUNNING_REVENUE_SQL"),
    ("run_customer_order_streaks", "CUSTOMER_ORDER_STREAKS_SQL"),
    ("run_region_month_over_month", "REGION_MONTH_OVER_MONTH_SQL"),
    ("run_revenue_ytd_and_prior_year", "REVENUE_YTD_AND_PRIOR_YEAR_SQL"),
    ("run_customer_revenue_deciles", "CUSTOMER_REVENUE_DECILES_SQL"),
    ("run_co_purchased_products", "CO_PURCHASED_PRODUCTS_SQL"),
    ("run_lines_with_current_customer", "LINES_WITH_CURRENT_CUSTOMER_SQL"),
    ("run_category_share_of_region", "CATEGORY_SHARE_OF_REGION_SQL"),
    ("run_order_size_bands", "ORDER_SIZE_BANDS_SQL"),
    ("run_product_price_as_of_order", "PRODUCT_PRICE_AS_OF_ORDER_SQL"),
    ("run_orphan_reference_report", "ORPHAN_REFERENCE_REPORT_SQL"),
    ("run_entitled_region_sales", "ENTITLED_REGION_SALES_SQL"),
    ("run_mask_customer_pii", "MASK_CUSTOMER_PII_SQL"),
    ("run_silent_customers_by_month", "SILENT_CUSTOMERS_BY_MONTH_SQL"),
]


@pytest.mark.parametrize("fn,sql", CASES)
def test_report_matches_sql(spark, odd_root, fn, sql):
    assert_same(getattr(reports, fn)(spark, odd_root), odd_root, getattr(reports, sql))


def test_approx_daily_customers_within_bounds(spark, odd_root):
    from strata.plans.clean import run_clean_order_lines
    exact = {r[0]: r[1] for r in run_clean_order_lines(spark, odd_root).groupBy("order_date")
             .agg(F.count_distinct("customer_id")).collect()}
    approx = reports.run_approx_daily_customers(spark, odd_root).collect()
    errors = []
    for r in approx:
        e = exact[r.order_date]
        assert abs(r.approx_customers - e) <= 0.06 * e + 1
        if e == 1:
            assert r.approx_customers == 1
        errors.append(abs(r.approx_customers - e) / e)
    assert sum(errors) / len(errors) <= 0.03


def test_tokens_join_and_hide_ids(spark, data_root):
    t = reports.run_tokenize_customer_ids(spark, data_root)
    lines = reports._lines(spark, data_root)
    pairs = t.join(lines.select("order_id", "order_line_id", "customer_id"), ["order_id", "order_line_id"])
    per_token = pairs.groupBy("customer_token").agg(F.count_distinct("customer_id").alias("n"))
    assert per_token.filter("n > 1").count() == 0
    per_id = pairs.groupBy("customer_id").agg(F.count_distinct("customer_token").alias("n"))
    assert per_id.filter("n > 1").count() == 0
    assert pairs.filter(F.col("customer_token").contains(F.col("customer_id"))).count() == 0
    assert t.count() == lines.count()
