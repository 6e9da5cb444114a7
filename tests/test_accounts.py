import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.plans import accounts
from tests.oracle import assert_same

CASES = [
    ("run_apply_account_changes", "APPLY_ACCOUNT_CHANGES_SQL"),
    ("run_account_snapshot_as_of", "ACCOUNT_SNAPSHOT_AS_OF_SQL"),
    ("run_account_history_scd2", "ACCOUNT_HISTORY_SCD2_SQL"),
    ("run_account_change_images", "ACCOUNT_CHANGE_IMAGES_SQL"),
    ("run_account_load_history", "ACCOUNT_LOAD_HISTORY_SQL"),
    ("run_compact_account_log", "COMPACT_ACCOUNT_LOG_SQL"),
    ("run_restore_accounts_to_load", "RESTORE_ACCOUNTS_TO_LOAD_SQL"),
    ("run_apply_retention_history", "APPLY_RETENTION_HISTORY_SQL"),
    ("run_account_tier_changes", "ACCOUNT_TIER_CHANGES_SQL"),
    ("run_incremental_account_load", "INCREMENTAL_ACCOUNT_LOAD_SQL"),
    ("run_reconcile_incremental_accounts", "RECONCILE_INCREMENTAL_ACCOUNTS_SQL"),
    ("run_monthly_account_balances", "MONTHLY_ACCOUNT_BALANCES_SQL"),
    ("run_balance_by_tier_month", "BALANCE_BY_TIER_MONTH_SQL"),
]


@pytest.mark.parametrize("fn,sql", CASES)
def test_accounts_match_sql(spark, odd_root, fn, sql):
    assert_same(getattr(accounts, fn)(spark, odd_root), odd_root, getattr(accounts, sql))


SCHEMA = ("seq bigint, op string, account_id bigint, email string, tier string, balance decimal(12,2), "
          "committed_at timestamp, load_id int")


def _feed(spark):
    # made-up change feed for the test: accounts, emails and balances are invented
    t = dt.datetime(2025, 1, 1, 12)
    h = dt.timedelta(hours=30)
    rows = [
        (1, "I", 10, "a@example.com", "GOLD", Decimal("1.00"), t, 1),
        (2, "U", 10, "a@example.com", "GOLD", Decimal("2.00"), t + h, 2),
        (3, "D", 10, None, None, None, t + 2 * h, 3),
        (2, "U", 10, "a@example.com", "GOLD", Decimal("2.00"), t + h, 4),  # redelivered late
        (4, "I", 11, "b@example.com", None, Decimal("5.00"), t + h, 2),
        (5, "U", 11, "b@example.com", "SILVER", Decimal("5.00"), t, 3),  # committed before the mark
        (6, "X", 11, "b@example.com", "SILVER", Decimal("9.00"), t + 3 * h, 3),  # not a valid op
        (7, "I", 10, "c@example.com", "BRONZE", Decimal("3.00"), t + 4 * h, 5),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_order_and_splits_do_not_matter(spark):
    feed = _feed(spark)
    whole = sorted(accounts.live(accounts.account_state(feed)).collect())
    state = None
    for load in [5, 3, 1, 4, 2]:
        state = accounts.merge_into_state(state, feed.filter(F.col("load_id") == load)).cache()
    assert sorted(accounts.live(state).collect()) == whole
    again = accounts.merge_into_state(state, feed.filter(F.col("load_id") == 2))
    assert sorted(accounts.live(again).collect()) == whole
    assert [r.account_id for r in whole] == [10, 11]
    assert {r.account_id: r.seq for r in whole} == {10: 7, 11: 5}


def test_incremental_job_equals_closed_form_and_reruns_change_nothing(spark, tmp_path):
    feed = _feed(spark)
    job = accounts.IncrementalAccountLoad(spark, str(tmp_path / "incremental"))
    for r in range(1, 6):
        job.run(feed, r)
    job.run(feed, 3)
    job.run(feed, 5)
    got = sorted(job.target().collect())
    want = sorted(accounts.incremental_copy(feed).collect())
    assert got == want
    assert {r.account_id: r.seq for r in got} == {10: 7, 11: 4}


def stepwise_versions(feed):
    """Versions opened run by run over the loads, from plain rows of the change feed."""
    state, versions = {}, {}
    for load in sorted({r.load_id for r in feed}):
        for r in feed:
            if r.load_id == load and r.op in ("I", "U", "D"):
                rank = (r.seq, r.load_id, "IUD".index(r.op))
                if r.account_id not in state or rank >= state[r.account_id][0]:
                    state[r.account_id] = (rank, r)
        for account, (_, r) in state.items():
            opened = versions.setdefault(account, [])
            if r.op != "D" and (not opened or r.committed_at > opened[-1][0]):
                opened.append((r.committed_at, r.email, r.tier, r.balance))
    return {(account, start, opened[i + 1][0] if i + 1 < len(opened) else None, *values, i + 1 == len(opened))
            for account, opened in versions.items() for i, (start, *values) in enumerate(opened)}


def test_snapshot_versions_equal_stepwise_build(spark):
    chance = random.Random(11)
    start = dt.datetime(2026, 1, 1)
    # Invented changes: update times that run backwards, late loads, deletes and unknown ops.
    rows = [(seq, chance.choice("IUUUDX"), chance.randrange(12), f"e{chance.randrange(3)}", chance.choice(["GOLD", None]), None,
             start + dt.timedelta(hours=chance.randrange(60)), chance.randrange(1, 15)) for seq in range(400)]
    feed = spark.createDataFrame(rows, "seq long, op string, account_id long, email string, tier string, balance decimal(12,2), "
                                       "committed_at timestamp, load_id int")
    got = [tuple(r) for r in accounts.snapshot_versions(feed).collect()]
    assert len(got) == len(set(got)) and set(got) == stepwise_versions(feed.collect())
    repeated = feed.unionByName(feed.filter("load_id > 7").withColumn("load_id", F.lit(15)))
    assert {tuple(r) for r in accounts.snapshot_versions(repeated).collect()} >= {r for r in got if not r[-1]}


def test_load_history_counts_rows_with_other_ops(spark):
    feed = spark.createDataFrame([(1, "I", 1, dt.datetime(2025, 1, 1), 1), (1, "I", 1, dt.datetime(2025, 1, 1), 2), (2, "X", 1, dt.datetime(2025, 1, 3), 3)],
                                 "seq long, op string, account_id long, committed_at timestamp, load_id int")
    feed = feed.selectExpr("*", "'' AS email", "'' AS tier", "CAST(1 AS DECIMAL(12,2)) AS balance")
    got = {tuple(r) for r in accounts.load_history(feed, accounts.distinct_changes(feed)).collect()}
    assert got == {(1, 1, 1, 0, 0, 0, 0), (2, 1, 0, 0, 0, 1, 0), (3, 1, 0, 0, 0, 0, 0)}
