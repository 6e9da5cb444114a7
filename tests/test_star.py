import pytest

from strata.plans import star
from strata.sources.tables import Lake
from tests.oracle import assert_same

CASES = [
    ("run_dim_date", "DIM_DATE_SQL"),
    ("run_dim_product", "DIM_PRODUCT_SQL"),
    ("run_dim_customer_scd2", "DIM_CUSTOMER_SCD2_SQL"),
    ("run_fact_sales", "FACT_SALES_SQL"),
    ("run_fact_with_unknown_member", "FACT_WITH_UNKNOWN_MEMBER_SQL"),
    ("run_sales_wide_table", "SALES_WIDE_TABLE_SQL"),
    ("run_revenue_by_city_at_order_time", "REVENUE_BY_CITY_AT_ORDER_TIME_SQL"),
    ("run_dim_customer_scd3", "DIM_CUSTOMER_SCD3_SQL"),
    ("run_dim_customer_scd4", "DIM_CUSTOMER_SCD4_SQL"),
    ("run_dim_customer_scd6", "DIM_CUSTOMER_SCD6_SQL"),
    ("run_fact_fanout_check", "FACT_FANOUT_CHECK_SQL"),
    ("run_inferred_customer_members", "INFERRED_CUSTOMER_MEMBERS_SQL"),
    ("run_customer_original_values", "CUSTOMER_ORIGINAL_VALUES_SQL"),
]


@pytest.mark.parametrize("fn,sql", CASES)
def test_star_matches_sql(spark, odd_root, fn, sql):
    assert_same(getattr(star, fn)(spark, odd_root), odd_root, getattr(star, sql))


def test_versions_never_overlap(spark, odd_root):
    assert star.run_dimension_interval_check(spark, odd_root).count() == 0


def test_type_4_writes_two_tables(spark, odd_root, tmp_path):
    versions = star.customer_versions(Lake(spark, odd_root).customer_feed)
    current, history = star.write_scd4(versions, str(tmp_path / "scd4"))
    assert current.count() == current.select("customer_id").distinct().count() == versions.filter("is_current").count()
    assert history.count() == versions.filter("NOT is_current").count() == history.filter("valid_to IS NOT NULL").count()


def test_every_fact_key_has_a_dimension_row(spark, odd_root, tmp_path):
    parts = star.Star(spark, odd_root)
    star.write_dimensions(parts, str(tmp_path))
    fact = star.with_unknown_member(parts.fact())
    for name, key, label in (("dim_product", "product_key", "product_name"), ("dim_customer", "customer_key", "name")):
        dim = spark.read.parquet(str(tmp_path / name))
        assert fact.join(dim, key, "left_anti").count() == 0
        assert [r[label] for r in dim.filter(dim[key] == -1).collect()] == ["Unknown"]


def test_placeholders_give_way_to_real_versions(spark):
    """Invented customers: one never delivered, one delivered later, one delivered for the day of its first line."""
    held = spark.sql("SELECT * FROM VALUES ('A', DATE'2026-01-01', CAST(NULL AS DATE)), ('B', DATE'2026-01-01', NULL), ('C', DATE'2026-01-01', NULL) "
                     "AS t (customer_id, valid_from, valid_to)")
    versions = spark.sql("SELECT * FROM VALUES ('B', DATE'2026-02-01'), ('B', DATE'2026-03-01'), ('C', DATE'2026-01-01') AS t (customer_id, valid_from)")
    got = {(r.customer_id, str(r.valid_to)) for r in star.replace_placeholders(held, versions).collect()}
    assert got == {("A", "None"), ("B", "2026-02-01")}
