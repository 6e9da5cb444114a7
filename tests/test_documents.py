import pytest

from strata.plans import documents
from tests.oracle import assert_same

CASES = [
    ("run_flatten_order_docs", "FLATTEN_ORDER_DOCS_SQL"),
    ("run_upgrade_order_docs", "UPGRADE_ORDER_DOCS_SQL"),
    ("run_nest_customer_orders", "NEST_CUSTOMER_ORDERS_SQL"),
    ("run_tag_revenue_allocation", "TAG_REVENUE_ALLOCATION_SQL"),
]


@pytest.mark.parametrize("fn,sql", CASES)
def test_documents_match_sql(spark, odd_root, fn, sql):
    assert_same(getattr(documents, fn)(spark, odd_root), odd_root, getattr(documents, sql))


def test_allocation_preserves_totals(spark, odd_root):
    up = documents.run_upgrade_order_docs(spark, odd_root)
    total = float(up.agg({"order_total": "sum"}).first()[0])
    alloc = documents.tag_allocation(up).agg({"allocated_revenue": "sum"}).first()[0]
    assert abs(total - alloc) < 1e-6 * max(1.0, total)
