import random

import pytest
from pyspark.sql import functions as F

from strata.operators.joins import pairs_sharing
from strata.plans import customers
from strata.plans.clean import clean_customers
from strata.sources.tables import Lake
from tests.oracle import assert_same

CASES = [
    ("run_audit_customer_changes", "AUDIT_CUSTOMER_CHANGES_SQL"),
    ("run_customer_satellite", "CUSTOMER_SATELLITE_SQL"),
    ("run_customer_hub", "CUSTOMER_HUB_SQL"),
    ("run_order_links", "ORDER_LINKS_SQL"),
    ("run_customer_snapshot_diff", "CUSTOMER_SNAPSHOT_DIFF_SQL"),
]


@pytest.mark.parametrize("fn,sql", CASES)
def test_customers_match_sql(spark, odd_root, fn, sql):
    assert_same(getattr(customers, fn)(spark, odd_root), odd_root, getattr(customers, sql))


def test_applying_diff_to_old_snapshot_gives_new(spark, odd_root):
    feed = Lake(spark, odd_root).customer_feed
    old = clean_customers(feed.filter(F.col("_batch_date") <= "2025-12-31"))
    new = clean_customers(feed.filter(F.col("_batch_date") <= "2026-06-30"))
    diff = customers.snapshot_diff(old, new, "customer_id", customers.ATTRS)
    keep = old.join(diff.filter("change <> 'insert'"), "customer_id", "left_anti")
    applied = keep.select("customer_id", *customers.ATTRS).unionByName(
        new.join(diff.filter("change <> 'delete'").select("customer_id"), "customer_id", "left_semi")
        .select("customer_id", *customers.ATTRS))
    target = new.select("customer_id", *customers.ATTRS)
    assert applied.exceptAll(target).count() == 0 and target.exceptAll(applied).count() == 0


def test_hub_is_insert_only(spark, odd_root):
    lake = Lake(spark, odd_root)
    early = customers.hub(lake.customer_feed.filter("_batch_date <= '2025-06-30'"),
                          lake.order_lines.filter("_batch_date <= '2025-06-30'"))
    full = customers.hub(lake.customer_feed, lake.order_lines)
    added = customers.append_new_keys(early, full, ["customer_id"])
    assert early.unionByName(added).exceptAll(full).count() == 0
    assert early.join(full, list(early.columns), "left_anti").count() == 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_possible_duplicates_equal_all_pairs(spark, monkeypatch):
    chance = random.Random(8)
    names = ["Ana", "ana ", "Äna", "Anna", "nna", "An", "A", "Bo", "𝒳na", "", None, "\tana", "anab"]
    rows = [(f"C{i:03}", chance.choice(names), chance.choice(["Lund", " lund", "Ystad", "", None]),
             chance.choice(["a@example.com", "A@example.com ", None, "", f"{i}@example.com", f"{i}@example.com"])) for i in range(120)]
    table = spark.createDataFrame(rows, "customer_id string, name string, city string, email string")
    plain = [(i, *[(v or "").strip().lower() or None for v in values]) for i, *values in rows]
    want = set()
    for a in plain:
        for b in plain:
            if a[0] < b[0]:
                email = a[3] is not None and a[3] == b[3]
                name = None not in (a[1], b[1], a[2]) and a[2] == b[2] and edits(a[1], b[1]) <= 1
                if email or name:
                    want.add((a[0], b[0], email, name))
    got = [tuple(r) for r in customers.possible_duplicates(table).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_pairs_of_large_groups_are_spread_and_whole(spark):
    rows = spark.range(60).selectExpr("id", "IF(id < 50, 1, CAST(id AS INT)) AS k")
    got = {(r.id, r.other_id) for r in pairs_sharing(rows, ["k"], "id", rows_per_task=7).collect()}
    assert got == {(a, b) for a in range(50) for b in range(a + 1, 50)}
