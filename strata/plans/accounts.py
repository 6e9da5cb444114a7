"""Change capture over the accounts change feed.

A change is identified by ``seq``; copies of one seq are one change, and when
copies differ the one from the greatest load wins, then D over U over I.  The
current state of an account is its change with the greatest seq; deletes stay
in the state as tombstones so that a late, older update cannot revive a
deleted key, and readers hide them.  Because the state is a maximum over
(seq, load, op), applying changes in any order or in any split gives the same
result, which is what makes replays and micro-batch merges converge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.functions.columns import differs, sorted_name_array
from strata.session import scratch_dir
from strata.sources.tables import Lake, read_written

VALUES = ["email", "tier", "balance"]
STATE_COLUMNS = ["account_id", "email", "tier", "balance", "seq"]


def valid_changes(feed: DataFrame) -> DataFrame:
    """Rows whose op is exactly I, U or D; others are ignored by every account job."""
    return feed.filter(F.col("op").isin("I", "U", "D"))


def _op_rank() -> Column:
    return F.when(F.col("op") == "D", 3).when(F.col("op") == "U", 2).otherwise(1)


def _winner(*lead: Column) -> Column:
    return F.struct(*lead, F.col("load_id").alias("_l"), _op_rank().alias("_r"), F.col("account_id"), F.col("op"),
                    F.col("email"), F.col("tier"), F.col("balance"), F.col("committed_at"))


def distinct_changes(feed: DataFrame) -> DataFrame:
    """One row per seq: the winning copy's values plus ``first_load``, its earliest delivery."""
    agg = valid_changes(feed).groupBy("seq").agg(F.max(_winner()).alias("_w"), F.min("load_id").alias("first_load"))
    return agg.select("seq", "_w.account_id", "_w.op", "_w.email", "_w.tier", "_w.balance", "_w.committed_at",
                      F.col("_w._l").alias("load_id"), "first_load")


def account_state(changes: DataFrame) -> DataFrame:
    """State per account including tombstones: the change with the greatest (seq, load, op).

    Works on raw feed rows or on ``distinct_changes`` alike; it is an
    aggregation, so copies collapse map-side.
    """
    agg = valid_changes(changes).groupBy("account_id").agg(F.max(_winner(F.col("seq").alias("_s"))).alias("_w"))
    return agg.select("account_id", "_w.email", "_w.tier", "_w.balance", F.col("_w._s").alias("seq"), "_w.op",
                      (F.col("_w.op") == "D").alias("deleted"), "_w.committed_at", F.col("_w._l").alias("load_id"))


def live(state: DataFrame) -> DataFrame:
    """Hide tombstones: the readable current table."""
    return state.filter(~F.col("deleted")).select(*STATE_COLUMNS)


def merge_into_state(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of feed rows into a stored state (tombstones kept); replays change nothing."""
    incoming = valid_changes(batch).select("seq", "account_id", "op", "email", "tier", "balance", "committed_at",
                                           "load_id")
    if state is None:
        return account_state(incoming)
    prior = state.select("seq", "account_id", "op", "email", "tier", "balance", "committed_at", "load_id")
    return account_state(prior.unionByName(incoming))


def snapshot_versions(feed: DataFrame) -> DataFrame:
    """Type-2 versions from the snapshot after each load, a version opening when a row's update time has advanced.

    An open version starts at the latest update time seen so far, because
    earlier ones never open any.  Whether a row opens a version thus needs only a
    running maximum.  A load that brings nothing for an account leaves its row as
    it was, so only loads with changes matter: an account has one row per load at most.
    """
    per_load = valid_changes(feed).groupBy("account_id", "load_id").agg(F.max(_winner(F.col("seq").alias("_s"))).alias("_w"))
    by_load = Window.partitionBy("account_id").orderBy("load_id")
    shown = per_load.select("account_id", "load_id", F.max("_w").over(by_load).alias("_w")).filter(F.col("_w.op") != "D")
    updated = shown.select("account_id", "load_id", F.col("_w.committed_at").alias("valid_from"), *[F.col(f"_w.{c}") for c in VALUES])
    latest = F.max("valid_from").over(by_load.rowsBetween(Window.unboundedPreceding, -1))
    opened = updated.withColumn("_latest", latest).filter(F.col("_latest").isNull() | (F.col("valid_from") > F.col("_latest")))
    valid_to = F.lead("valid_from").over(by_load)
    return opened.select("account_id", "valid_from", valid_to.alias("valid_to"), *VALUES, valid_to.isNull().alias("is_current"))


def history_scd2(changes: DataFrame) -> DataFrame:
    """Validity ranges of each account's values rebuilt from distinct changes.

    An I or U equal (NULL-safely) to the version open before it is a no-op;
    after a D, or as the first change, an I or U always opens.
    """
    w = Window.partitionBy("account_id").orderBy("seq")
    prev_op = F.lag("op").over(w)
    same = ~differs("email", F.lag("email").over(w)) & ~differs("tier", F.lag("tier").over(w)) & ~differs(
        "balance", F.lag("balance").over(w))
    noop = F.col("op").isin("I", "U") & prev_op.isin("I", "U") & same
    kept = changes.withColumn("_noop", F.coalesce(noop, F.lit(False))).filter(~F.col("_noop"))
    k = Window.partitionBy("account_id").orderBy("seq")
    versions = kept.withColumn("valid_to", F.lead("committed_at").over(k)).filter(F.col("op") != "D")
    return versions.select("account_id", F.col("committed_at").alias("valid_from"), "valid_to", *VALUES,
                           F.col("valid_to").isNull().alias("is_current"), "seq")


def change_images(changes: DataFrame, start: int, end: int) -> DataFrame:
    """Changes first delivered in loads (start, end] with the values before and after each."""
    w = Window.partitionBy("account_id").orderBy("seq")
    prev_live = F.lag("op").over(w).isin("I", "U")
    d = changes.select("*", *[F.when(prev_live, F.lag(c).over(w)).alias(f"before_{c}") for c in VALUES])
    after = F.col("op") != "D"
    return (d.filter((F.col("first_load") > start) & (F.col("first_load") <= end))
            .select("seq", "account_id", "op", F.col("first_load").alias("load_id"),
                    *[F.col(f"before_{c}") for c in VALUES],
                    *[F.when(after, F.col(c)).alias(f"after_{c}") for c in VALUES]))


def load_history(feed: DataFrame, changes: DataFrame, first_day: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Per load: all its rows, first-delivered inserts, updates and deletes, redelivered copies and late changes.

    Rows with another op than I, U or D count as rows of their load and nowhere else.
    """
    rows = feed.groupBy("load_id").agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("op").isin("I", "U", "D")).alias("_valid"))
    load_day = F.date_add(F.lit(first_day), F.col("first_load") - 1)
    firsts = changes.groupBy(F.col("first_load").alias("load_id")).agg(
        F.count_if(F.col("op") == "I").alias("inserts"), F.count_if(F.col("op") == "U").alias("updates"),
        F.count_if(F.col("op") == "D").alias("deletes"), F.count(F.lit(1)).alias("_firsts"),
        F.count_if(F.to_date("committed_at") < load_day).alias("late"))
    j = rows.join(firsts, "load_id", "left")
    z = F.lit(0).cast("bigint")
    return j.select("load_id", "rows", F.coalesce("inserts", z).alias("inserts"),
                    F.coalesce("updates", z).alias("updates"), F.coalesce("deletes", z).alias("deletes"),
                    (F.col("_valid") - F.coalesce("_firsts", z)).alias("redelivered"), F.coalesce("late", z).alias("late"))


def compact_log(changes: DataFrame, as_of: dt.datetime, ttl_days: int) -> DataFrame:
    """Last write per key as of a time; tombstoned and expired keys vanish."""
    visible = changes.filter(F.col("committed_at") <= F.lit(as_of))
    st = account_state(visible)
    horizon = F.lit(as_of) - F.expr(f"INTERVAL {ttl_days} DAYS")
    return (st.filter(~F.col("deleted") & (F.col("committed_at") > horizon))
            .select(*STATE_COLUMNS, "committed_at"))


def compensating_changes(now: DataFrame, past: DataFrame) -> DataFrame:
    """Changes that turn the current table back into an earlier one."""
    n = now.select("account_id", *[F.col(c).alias(f"_n_{c}") for c in VALUES], F.lit(True).alias("_in_now"))
    p = past.select("account_id", *VALUES, F.lit(True).alias("_in_past"))
    j = n.join(p, "account_id", "full")
    op = (F.when(F.col("_in_now").isNull(), F.lit("I")).when(F.col("_in_past").isNull(), F.lit("D"))
          .otherwise(F.lit("U")))
    changed = F.lit(False)
    for c in VALUES:
        changed = changed | differs(c, f"_n_{c}")
    keep = F.col("_in_now").isNull() | F.col("_in_past").isNull() | changed
    return j.filter(keep).select("account_id", op.alias("op"), *VALUES)


def retain_after(history: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Drop versions superseded before the cutoff; every state after it is unchanged."""
    return history.filter(F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(cutoff)))


def tier_changes(changes: DataFrame) -> DataFrame:
    """Rows where the tier differs NULL-safely from the account's previous I or U change."""
    iu = changes.filter(F.col("op").isin("I", "U"))
    w = Window.partitionBy("account_id").orderBy("seq")
    d = iu.select("account_id", "seq", "committed_at", F.lag("tier").over(w).alias("previous_tier"), "tier",
                  F.lag("seq").over(w).isNotNull().alias("_has_prev"))
    return d.filter(F.col("_has_prev") & differs("tier", "previous_tier")).drop("_has_prev")


def incremental_copy(feed: DataFrame) -> DataFrame:
    """Target of a daily high-water-mark load after all runs, in closed form.

    The mark after run r is the greatest committed_at of I and U rows in loads
    up to r, so a row of load l is taken exactly when its committed_at exceeds
    the greatest one of loads before l.  Per load maxima are one row per load,
    broadcast back to the rows.
    """
    iu = valid_changes(feed).filter(F.col("op").isin("I", "U"))
    per_load = iu.groupBy("load_id").agg(F.max("committed_at").alias("_m"))
    marks = per_load.select("load_id", F.max("_m").over(
        Window.orderBy("load_id").rowsBetween(Window.unboundedPreceding, -1)).alias("_mark"))
    taken = iu.join(F.broadcast(marks), "load_id").filter(F.col("_mark").isNull()
                                                          | (F.col("committed_at") > F.col("_mark")))
    best = F.max(F.struct(F.col("seq").alias("_s"), F.col("load_id").alias("_l"), "email", "tier", "balance",
                          "committed_at"))
    agg = taken.groupBy("account_id").agg(best.alias("_w"))
    return agg.select("account_id", "_w.email", "_w.tier", "_w.balance", F.col("_w._s").alias("seq"),
                      "_w.committed_at")


class IncrementalAccountLoad:
    """The daily high-water-mark copy as a resumable job.

    Under ``root`` the target is kept in one folder per run (``run=<r>``) and a
    run log (``log``) records each finished run with the mark it stored.  A run
    reads the mark from the log, takes I and U rows committed after it, upserts
    them into the latest target by greatest seq, writes the next target folder
    and only then appends to the log.  A run already in the log is skipped, so
    rerunning changes nothing; a run that stopped midway is simply redone.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def log(self) -> list:
        runs = read_written(self.spark, f"{self.root}/log")
        return [] if runs is None else sorted(runs.collect(), key=lambda r: r["run"])

    def target(self) -> DataFrame | None:
        runs = self.log()
        if not runs:
            return None
        return self.spark.read.parquet(f"{self.root}/run={runs[-1]['run']}")

    def run(self, feed: DataFrame, r: int) -> None:
        runs = self.log()
        if any(x["run"] >= r for x in runs):
            return
        mark = runs[-1]["mark"] if runs else None
        current = self.target()
        visible = valid_changes(feed).filter((F.col("load_id") <= r) & F.col("op").isin("I", "U"))
        taken = visible if mark is None else visible.filter(F.col("committed_at") > F.lit(mark))
        cols = ["account_id", "email", "tier", "balance", "seq", "committed_at"]
        rows = taken.select(*cols)
        if current is not None:
            rows = current.select(*cols).unionByName(rows)
        best = F.max(F.struct(F.col("seq").alias("_s"), "email", "tier", "balance", "committed_at"))
        merged = rows.groupBy("account_id").agg(best.alias("_w")).select(
            "account_id", "_w.email", "_w.tier", "_w.balance", F.col("_w._s").alias("seq"), "_w.committed_at")
        out = f"{self.root}/run={r}"
        merged.write.mode("overwrite").parquet(out)
        new_mark = self.spark.read.parquet(out).agg(F.max("committed_at")).first()[0]
        self.spark.createDataFrame([(r, new_mark)], "run int, mark timestamp").write.mode("append").parquet(
            f"{self.root}/log")


def differences(source: DataFrame, target: DataFrame) -> DataFrame:
    """Accounts missing from, extra in, or different in the target, with the differing columns."""
    s = source.select("account_id", *VALUES, F.lit(True).alias("_in_s"))
    t = target.select("account_id", *[F.col(c).alias(f"_t_{c}") for c in VALUES], F.lit(True).alias("_in_t"))
    j = s.join(t, "account_id", "full")
    diff = sorted_name_array({c: differs(c, f"_t_{c}") for c in VALUES})
    status = (F.when(F.col("_in_t").isNull(), F.lit("missing")).when(F.col("_in_s").isNull(), F.lit("extra"))
              .otherwise(F.lit("different")))
    both = F.col("_in_s").isNotNull() & F.col("_in_t").isNotNull()
    out = j.select("account_id", status.alias("status"),
                   F.when(both, diff).otherwise(F.array().cast("array<string>")).alias("mismatched_columns"))
    return out.filter((F.col("status") != "different") | (F.size("mismatched_columns") > 0))


def month_end_balances(changes: DataFrame, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """Each live account's tier and balance at every month end in the range.

    A change counts from the month end of its commit day on.  Changes are
    reduced per (account, first visible month end); a running maximum gives the
    state there, which holds until the account's next such month end.
    """
    lo = F.last_day(F.lit(first_month))
    hi = F.last_day(F.lit(last_month))
    cut = F.last_day(F.to_date("committed_at"))
    c = changes.withColumn("_m0", F.greatest(cut, lo)).filter(cut <= hi)
    per = c.groupBy("account_id", "_m0").agg(
        F.max(F.struct(F.col("seq").alias("_s"), F.col("op"), "tier", "balance")).alias("_b"))
    w = Window.partitionBy("account_id").orderBy("_m0")
    st = per.select("account_id", "_m0", F.max("_b").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_st"),
                    F.lead("_m0").over(w).alias("_next"))
    until = F.when(F.col("_next").isNull(), hi).otherwise(F.last_day(F.add_months("_next", -1)))
    months = F.sequence(F.trunc("_m0", "month"), F.trunc(until, "month"), F.expr("INTERVAL 1 MONTH"))
    out = st.filter(F.col("_st.op") != "D").select("account_id", F.explode(months).alias("_ms"), "_st")
    return out.select(F.last_day("_ms").alias("month_end"), "account_id", F.col("_st.tier").alias("tier"),
                      F.col("_st.balance").alias("balance"))


def balance_by_tier(balances: DataFrame) -> DataFrame:
    """Accounts and total balance per tier and month end, with the quarter-end total of the same tier."""
    t = balances.groupBy("month_end", "tier").agg(F.count(F.lit(1)).alias("accounts"),
                                                  F.sum("balance").alias("total_balance"))
    q = t.select(F.col("month_end").alias("_qm"), F.col("tier").alias("_qt"),
                 F.col("total_balance").alias("quarter_end_balance"))
    qend = F.last_day(F.add_months(F.trunc("month_end", "quarter"), 2))
    j = t.join(q, (qend == q._qm) & t.tier.eqNullSafe(q._qt), "left")
    return j.select("month_end", "tier", "accounts", "total_balance", "quarter_end_balance")


# ---- queries over one lake folder -------------------------------------------------------------

def _feed(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).account_changes


def run_apply_account_changes(spark: SparkSession, root: str) -> DataFrame:
    return live(account_state(_feed(spark, root)))


def run_account_snapshot_as_of(spark: SparkSession, root: str, k: int = 200) -> DataFrame:
    return live(account_state(_feed(spark, root).filter(F.col("load_id") <= k)))


def run_account_snapshots_by_update_time(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_versions(Lake(spark, root).account_changes)


def run_account_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    return history_scd2(distinct_changes(_feed(spark, root)))


def run_account_change_images(spark: SparkSession, root: str) -> DataFrame:
    return change_images(distinct_changes(_feed(spark, root)), 100, 110)


def run_account_load_history(spark: SparkSession, root: str) -> DataFrame:
    feed = _feed(spark, root)
    return load_history(feed, distinct_changes(feed))


def run_compact_account_log(spark: SparkSession, root: str) -> DataFrame:
    return compact_log(distinct_changes(_feed(spark, root)), dt.datetime(2026, 6, 30), 180)


def run_restore_accounts_to_load(spark: SparkSession, root: str) -> DataFrame:
    feed = _feed(spark, root)
    now = live(account_state(feed))
    past = live(account_state(feed.filter(F.col("load_id") <= 300)))
    return compensating_changes(now, past)


def run_apply_retention_history(spark: SparkSession, root: str) -> DataFrame:
    """Rewrites the history without the versions superseded before 2026 to a new location and returns it."""
    path = scratch_dir(spark, "account-history")
    retain_after(history_scd2(distinct_changes(_feed(spark, root))), dt.datetime(2026, 1, 1)).write.parquet(path)
    return spark.read.parquet(path)


def run_account_tier_changes(spark: SparkSession, root: str) -> DataFrame:
    return tier_changes(distinct_changes(_feed(spark, root)))


def run_incremental_account_load(spark: SparkSession, root: str) -> DataFrame:
    return incremental_copy(_feed(spark, root))


def run_reconcile_incremental_accounts(spark: SparkSession, root: str) -> DataFrame:
    feed = _feed(spark, root)
    return differences(live(account_state(feed)), incremental_copy(feed))


def run_monthly_account_balances(spark: SparkSession, root: str) -> DataFrame:
    return month_end_balances(distinct_changes(_feed(spark, root)), dt.date(2025, 1, 1), dt.date(2026, 6, 1))


def run_balance_by_tier_month(spark: SparkSession, root: str) -> DataFrame:
    balances = month_end_balances(distinct_changes(_feed(spark, root)), dt.date(2025, 1, 1), dt.date(2026, 6, 1))
    return balance_by_tier(balances)


# ---- reference SQL (DuckDB) over the raw tables registered as views -------------------------

_VALID = "(SELECT * FROM account_changes WHERE op IN ('I', 'U', 'D'))"


def _distinct_sql(source: str) -> str:
    return f"""(SELECT seq, account_id, op, email, tier, balance, committed_at, load_id, first_load FROM (
  SELECT *, min(load_id) OVER (PARTITION BY seq) AS first_load,
         row_number() OVER (PARTITION BY seq ORDER BY load_id DESC,
            CASE op WHEN 'D' THEN 3 WHEN 'U' THEN 2 ELSE 1 END DESC, account_id DESC, op DESC,
            email DESC NULLS LAST, tier DESC NULLS LAST, balance DESC NULLS LAST, committed_at DESC) AS rn
  FROM {source}) WHERE rn = 1)"""


def _apply_sql(source: str) -> str:
    return f"""(SELECT account_id, email, tier, balance, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY seq DESC) AS rn FROM {_distinct_sql(source)})
  WHERE rn = 1 AND op <> 'D')"""


_D = _distinct_sql(_VALID)

APPLY_ACCOUNT_CHANGES_SQL = f"SELECT * FROM {_apply_sql(_VALID)}"

ACCOUNT_SNAPSHOT_AS_OF_SQL = f"SELECT * FROM {_apply_sql('(SELECT * FROM ' + _VALID + ' WHERE load_id <= 200)')}"

ACCOUNT_HISTORY_SCD2_SQL = f"""
WITH d AS {_D},
l AS (SELECT *, lag(op) OVER w AS pop, lag(email) OVER w AS pe, lag(tier) OVER w AS pt, lag(balance) OVER w AS pb
      FROM d WINDOW w AS (PARTITION BY account_id ORDER BY seq)),
k AS (SELECT * FROM l WHERE NOT coalesce(op IN ('I', 'U') AND pop IN ('I', 'U') AND email IS NOT DISTINCT FROM pe
                                          AND tier IS NOT DISTINCT FROM pt AND balance IS NOT DISTINCT FROM pb, false)),
v AS (SELECT *, lead(committed_at) OVER (PARTITION BY account_id ORDER BY seq) AS valid_to FROM k)
SELECT account_id, committed_at AS valid_from, valid_to, email, tier, balance, valid_to IS NULL AS is_current, seq
FROM v WHERE op <> 'D'
"""

ACCOUNT_CHANGE_IMAGES_SQL = f"""
WITH d AS {_D},
l AS (SELECT *, lag(op) OVER w AS pop, lag(email) OVER w AS pe, lag(tier) OVER w AS pt, lag(balance) OVER w AS pb
      FROM d WINDOW w AS (PARTITION BY account_id ORDER BY seq))
SELECT seq, account_id, op, first_load AS load_id,
       CASE WHEN pop IN ('I', 'U') THEN pe END AS before_email, CASE WHEN pop IN ('I', 'U') THEN pt END AS before_tier,
       CASE WHEN pop IN ('I', 'U') THEN pb END AS before_balance,
       CASE WHEN op <> 'D' THEN email END AS after_email, CASE WHEN op <> 'D' THEN tier END AS after_tier,
       CASE WHEN op <> 'D' THEN balance END AS after_balance
FROM l WHERE first_load > 100 AND first_load <= 110
"""

ACCOUNT_LOAD_HISTORY_SQL = f"""
WITH d AS {_D},
r AS (SELECT load_id, count(*) AS rows, count(*) FILTER (WHERE op IN ('I', 'U', 'D')) AS valid FROM account_changes GROUP BY 1),
f AS (SELECT first_load AS load_id, count(*) FILTER (WHERE op = 'I') AS inserts,
             count(*) FILTER (WHERE op = 'U') AS updates, count(*) FILTER (WHERE op = 'D') AS deletes,
             count(*) AS n,
             count(*) FILTER (WHERE CAST(timezone('UTC', committed_at) AS DATE)
                                    < DATE '2025-01-01' + (first_load - 1)) AS late
      FROM d GROUP BY 1)
SELECT r.load_id, r.rows, coalesce(f.inserts, 0) AS inserts, coalesce(f.updates, 0) AS updates,
       coalesce(f.deletes, 0) AS deletes, r.valid - coalesce(f.n, 0) AS redelivered, coalesce(f.late, 0) AS late
FROM r LEFT JOIN f USING (load_id)
"""

COMPACT_ACCOUNT_LOG_SQL = f"""
WITH d AS {_D},
s AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY seq DESC) AS rn
      FROM d WHERE committed_at <= TIMESTAMPTZ '2026-06-30 00:00:00+00')
SELECT account_id, email, tier, balance, seq, committed_at FROM s
WHERE rn = 1 AND op <> 'D' AND committed_at > TIMESTAMPTZ '2026-06-30 00:00:00+00' - INTERVAL 180 DAY
"""

RESTORE_ACCOUNTS_TO_LOAD_SQL = f"""
WITH n AS {_apply_sql(_VALID)}, p AS {_apply_sql('(SELECT * FROM ' + _VALID + ' WHERE load_id <= 300)')}
SELECT coalesce(n.account_id, p.account_id) AS account_id,
       CASE WHEN n.account_id IS NULL THEN 'I' WHEN p.account_id IS NULL THEN 'D' ELSE 'U' END AS op,
       p.email, p.tier, p.balance
FROM n FULL JOIN p ON n.account_id = p.account_id
WHERE n.account_id IS NULL OR p.account_id IS NULL OR n.email IS DISTINCT FROM p.email
   OR n.tier IS DISTINCT FROM p.tier OR n.balance IS DISTINCT FROM p.balance
"""

APPLY_RETENTION_HISTORY_SQL = f"""
SELECT * FROM ({ACCOUNT_HISTORY_SCD2_SQL}) WHERE valid_to IS NULL OR valid_to > TIMESTAMPTZ '2026-01-01 00:00:00+00'
"""

ACCOUNT_TIER_CHANGES_SQL = f"""
WITH d AS {_D},
l AS (SELECT account_id, seq, committed_at, lag(tier) OVER w AS previous_tier, tier, lag(seq) OVER w AS ps
      FROM d WHERE op IN ('I', 'U') WINDOW w AS (PARTITION BY account_id ORDER BY seq))
SELECT account_id, seq, committed_at, previous_tier, tier FROM l
WHERE ps IS NOT NULL AND tier IS DISTINCT FROM previous_tier
"""

INCREMENTAL_ACCOUNT_LOAD_SQL = f"""
WITH iu AS (SELECT * FROM {_VALID} WHERE op IN ('I', 'U')),
pl AS (SELECT load_id, max(committed_at) AS m FROM iu GROUP BY 1),
mk AS (SELECT load_id, max(m) OVER (ORDER BY load_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM pl),
t AS (SELECT iu.* FROM iu JOIN mk USING (load_id) WHERE mark IS NULL OR committed_at > mark),
s AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY seq DESC, load_id DESC, email DESC NULLS LAST,
                                   tier DESC NULLS LAST, balance DESC NULLS LAST, committed_at DESC) AS rn FROM t)
SELECT account_id, email, tier, balance, seq, committed_at FROM s WHERE rn = 1
"""

RECONCILE_INCREMENTAL_ACCOUNTS_SQL = f"""
WITH s AS {_apply_sql(_VALID)}, t AS ({INCREMENTAL_ACCOUNT_LOAD_SQL}),
j AS (SELECT coalesce(s.account_id, t.account_id) AS account_id,
             CASE WHEN t.account_id IS NULL THEN 'missing' WHEN s.account_id IS NULL THEN 'extra' ELSE 'different' END
               AS status,
             CASE WHEN s.account_id IS NOT NULL AND t.account_id IS NOT NULL THEN list_sort(list_filter(
               [CASE WHEN s.email IS DISTINCT FROM t.email THEN 'email' END,
                CASE WHEN s.tier IS DISTINCT FROM t.tier THEN 'tier' END,
                CASE WHEN s.balance IS DISTINCT FROM t.balance THEN 'balance' END], lambda x: x IS NOT NULL))
             ELSE []::VARCHAR[] END AS mismatched_columns
      FROM s FULL JOIN t ON s.account_id = t.account_id)
SELECT * FROM j WHERE status <> 'different' OR len(mismatched_columns) > 0
"""

MONTHLY_ACCOUNT_BALANCES_SQL = f"""
WITH d AS {_D},
me AS (SELECT last_day(unnest(generate_series(DATE '2025-01-01', DATE '2026-06-01', INTERVAL 1 MONTH))::DATE)
         AS month_end),
j AS (SELECT me.month_end, d.*, row_number() OVER (PARTITION BY me.month_end, d.account_id ORDER BY d.seq DESC) AS rn
      FROM me JOIN d ON CAST(timezone('UTC', d.committed_at) AS DATE) <= me.month_end)
SELECT month_end, account_id, tier, balance FROM j WHERE rn = 1 AND op <> 'D'
"""

BALANCE_BY_TIER_MONTH_SQL = f"""
WITH b AS ({MONTHLY_ACCOUNT_BALANCES_SQL}),
t AS (SELECT month_end, tier, count(*) AS accounts, sum(balance) AS total_balance FROM b GROUP BY 1, 2)
SELECT a.month_end, a.tier, a.accounts, a.total_balance, q.total_balance AS quarter_end_balance
FROM t a LEFT JOIN t q ON q.tier IS NOT DISTINCT FROM a.tier
     AND q.month_end = last_day((date_trunc('quarter', a.month_end) + INTERVAL 2 MONTH)::DATE)
"""
