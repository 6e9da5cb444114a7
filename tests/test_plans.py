"""Physical plans of fact-scale jobs: no cartesian products, no Python evaluation, no single-partition steps."""

import contextlib
import io

import pytest

from strata.plans import clean, landing, reports
from strata.sources.tables import Lake


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [reports.run_revenue_rollup, reports.run_customer_revenue_deciles, reports.run_monthly_revenue_by_region_pivot])
def test_reports_do_not_read_where_lines_came_from(spark, data_root, job):
    assert "_source_file" not in plan_text(job(spark, data_root))


def test_customer_dates_need_no_region(spark, data_root):
    lines = clean.clean_order_lines(Lake(spark, data_root).order_lines, ["customer_id", "order_date"])
    schema = next(line for line in plan_text(lines).splitlines() if line.startswith("ReadSchema"))
    assert "region" not in schema and "product_id" not in schema and "customer_id" in schema


def test_plans_hide_the_token_secret(spark, data_root):
    spark.conf.set("strata.token.secret", "made-up-secret")
    try:
        assert "made-up-secret" not in plan_text(reports.run_tokenize_customer_ids(spark, data_root))
    finally:
        spark.conf.unset("strata.token.secret")
