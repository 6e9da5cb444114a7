import pytest

from strata.plans import clean
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["data_root", "odd_root"])
def test_clean_layer_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(clean.run_clean_order_lines(spark, root), root, clean.CLEAN_ORDER_LINES_SQL)
    assert_same(clean.run_clean_customers(spark, root), root, clean.CLEAN_CUSTOMERS_SQL)
    assert_same(clean.run_clean_products(spark, root), root, clean.CLEAN_PRODUCTS_SQL)


def test_latest_valid_row_wins_and_bad_rows_never_reach_clean(spark):
    import datetime as dt
    from decimal import Decimal
    # made-up order lines for the test: a correction, an invalid correction, an exact repeat and a NULL quantity
    t1 = dt.datetime(2026, 8, 2, 1)
    t2 = dt.datetime(2026, 8, 3, 1)
    rows = [
        ("O1", 1, dt.date(2026, 8, 2), "C1", "P1", 2, Decimal("10.00"), " east", t1, "f1", "2026-08-02"),
        ("O1", 1, dt.date(2026, 8, 2), "C1", "P1", 3, Decimal("15.00"), "EAST", t2, "f2", "2026-08-03"),
        ("O2", 1, dt.date(2026, 8, 2), "C2", "P1", 1, Decimal("5.00"), None, t1, "f1", "2026-08-02"),
        ("O2", 1, dt.date(2026, 8, 2), "C2", "P1", -1, Decimal("-5.00"), None, t2, "f2", "2026-08-03"),
        ("O3", 1, dt.date(2026, 8, 2), "C3", "P1", 0, Decimal("0.00"), "west ", t1, "f1", "2026-08-02"),
        ("O3", 1, dt.date(2026, 8, 2), "C3", "P1", 0, Decimal("0.00"), "west ", t1, "f1", "2026-08-02"),
        ("O4", 1, dt.date(2026, 8, 2), "C4", "P1", None, Decimal("1.00"), "x", t1, "f1", "2026-08-02"),
    ]
    raw = spark.createDataFrame(rows, clean.ORDER_COLUMNS and
                                "order_id string, order_line_id int, order_date date, customer_id string, "
                                "product_id string, quantity int, amount decimal(12,2), region string, "
                                "_ingest_ts timestamp, _source_file string, _batch_date string")
    got = {(r.order_id, r.quantity, r.region) for r in clean.clean_order_lines(raw).collect()}
    assert got == {("O1", 3, "EAST"), ("O2", 1, None), ("O3", 0, "WEST")}
    bad = clean.quarantined_orders(raw).collect()
    assert sorted(r.reasons for r in bad) == [["amount_negative", "quantity_negative"], ["quantity_null"]]
