import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators.aggregates import exact_percentiles
from strata.plans import refresh, sales, schedules
from strata.plans.clean import clean_order_lines
from strata.sources.tables import Lake
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["data_root", "odd_root"])
@pytest.mark.parametrize("job,sql", [
    (sales.run_daily_sales_grid, sales.DAILY_SALES_GRID_SQL), (sales.run_customer_statement, sales.CUSTOMER_STATEMENT_SQL),
    (sales.run_customer_360, sales.CUSTOMER_360_SQL), (schedules.run_job_incidents, schedules.JOB_INCIDENTS_SQL),
    (schedules.run_job_backfill_plan, schedules.JOB_BACKFILL_PLAN_SQL)])
def test_jobs_match_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_statement_takes_any_customer_and_month(spark, data_root):
    lines = clean_order_lines(Lake(spark, data_root).order_lines)
    sales.provide_customer_statement(lines)
    customer = lines.filter("order_date < '2026-01-01'").agg(F.min(F.struct("customer_id", "order_date"))).first()[0]
    month = customer.order_date.replace(day=1)
    plain = lines.filter((F.col("customer_id") == customer.customer_id) & (F.trunc("order_date", "MM") == F.lit(month)))
    got = spark.sql("SELECT * FROM customer_statement(:customer, :month)", {"customer": customer.customer_id, "month": month}).collect()
    assert {(r.order_id, r.order_date) for r in got} == {(r.order_id, r.order_date) for r in plain.collect()}
    assert max(r.running_total for r in got) == plain.agg(F.sum("amount")).first()[0]
    assert spark.sql("SELECT * FROM customer_statement('nobody', DATE'2026-03-01')").collect() == []


def test_every_failed_run_is_in_one_incident(spark, data_root):
    runs = Lake(spark, data_root).job_runs
    assert schedules.incidents(runs).agg(F.sum("failed_runs")).first()[0] == runs.filter("status = 'Failed'").count()


def test_customers_per_period_stay_within_the_error(spark, data_root):
    lines = clean_order_lines(Lake(spark, data_root).order_lines)
    exact = {}
    for r in lines.select("order_date", "customer_id").collect():
        for start in (("week", r.order_date - dt.timedelta(r.order_date.weekday())), ("month", r.order_date.replace(day=1))):
            exact.setdefault(start, []).append(r.customer_id)
    got = sales.run_customers_per_week_and_month(spark, data_root).collect()
    assert {(r.period, r.period_start): r.lines for r in got} == {k: len(v) for k, v in exact.items()}
    for r in got:
        distinct = len(set(exact[r.period, r.period_start]))
        assert abs(r.approx_customers - distinct) <= 0.06 * distinct + 1
    assert len({sum(r.revenue for r in got if r.period == p) for p in ("week", "month")}) == 1


def test_refresh_dates_equal_comparing_the_clean_layer_batch_by_batch(spark):
    """Invented order rows: corrections, moves to other dates, invalid rows and repeats over five batches."""
    day, sent = dt.date(2026, 1, 1), dt.datetime(2026, 1, 2)
    rows = []
    for n in range(160):
        late = n * 7 % 5
        rows.append((f"O{n % 9}", n % 2, day + dt.timedelta(n * 5 % 3), "C1", "P1", (n * 3) % 4 - (n % 11 == 0), None if n % 13 == 0 else n * 7 % 6,
                     "east" if n % 3 else None, sent + dt.timedelta(hours=n * 11 % 17), "f", f"2026-01-0{1 + late}"))
    raw = spark.createDataFrame(rows + rows[:20], "order_id string, order_line_id int, order_date date, customer_id string, product_id string, quantity int, "
                                "amount int, region string, _ingest_ts timestamp, _source_file string, _batch_date string")
    raw = raw.withColumn("amount", F.col("amount").cast("decimal(12,2)")).checkpoint()
    want, before = {}, {}
    for batch in sorted({r[-1] for r in rows}):
        state = {(r.order_id, r.order_line_id): r for r in clean_order_lines(raw.filter(F.col("_batch_date") <= batch)).collect()}
        for key, new in state.items():
            old = before.get(key)
            if old is not None and all(old[c] == new[c] for c in refresh.VALUES):
                continue
            for date in {new.order_date} | ({old.order_date} if old else set()):
                cell = want.setdefault((batch, date), [0, 0, 0])
                cell[0 if old is None else 1] += 1
                cell[2] += (new.amount if new.order_date == date else 0) - (old.amount if old and old.order_date == date else 0)
        before = state
    got = {(r.batch_date, r.order_date): [r.added_lines, r.changed_lines, r.revenue_change] for r in refresh.dates_to_refresh(raw).collect()}
    assert got == want


def test_revenue_changes_add_up_to_the_clean_revenue(spark, odd_root):
    changes = refresh.run_order_dates_to_refresh(spark, odd_root).groupBy("order_date").agg(F.sum("revenue_change").alias("v"))
    clean = clean_order_lines(Lake(spark, odd_root).order_lines).groupBy("order_date").agg(F.sum("amount").alias("v"))
    assert {r.order_date: r.v for r in changes.collect() if r.v} == {r.order_date: r.v for r in clean.collect() if r.v}


def test_percentiles_equal_those_of_spark(spark):
    rows = spark.range(3000).selectExpr("IF(id % 3 = 0, NULL, CAST(id % 5 AS STRING)) AS k", "IF(id % 50 = 0, NULL, id * 7919 % 211 / 4) AS v")
    want = rows.groupBy("k").agg(F.count("v").alias("rows"), F.percentile("v", 0.5), F.percentile("v", 0.9), F.percentile("v", 1.0))
    got = exact_percentiles(rows, ["k"], "v", {"a": 0.5, "b": 0.9, "c": 1.0})
    assert {r[0]: [round(x, 9) for x in r[1:]] for r in got.collect()} == {r[0]: [round(x, 9) for x in r[1:]] for r in want.collect()}
