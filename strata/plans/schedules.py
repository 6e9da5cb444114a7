"""Scheduled jobs of the lake, from their run log: outages and the dates to run again.

A job's runs are ordered in one window.  Their number grows with time alone, some
ten a day at most, not with the data that the job moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.sources.tables import Lake

JOB = ["workspace", "job_name"]


def incidents(runs: DataFrame) -> DataFrame:
    """One row per outage: from a job's first failed run to its next success, whatever day either belongs to.

    All failures with the same number of successes before them belong together,
    and the next success, if there is one, ends their outage.
    """
    in_order = Window.partitionBy(*JOB).orderBy("started_at", "run_id")
    succeeded = F.col("status") == "Succeeded"
    failures = runs.filter(F.col("status").isin("Succeeded", "Failed")).select(
        *JOB, "run_id", "started_at", "status", F.count_if(succeeded).over(in_order).alias("_successes"),
        F.first(F.when(succeeded, F.struct("ended_at")), ignorenulls=True).over(
            in_order.rowsBetween(Window.currentRow, Window.unboundedFollowing)).alias("_end")).filter(~succeeded)
    outages = failures.groupBy(*JOB, "_successes").agg(
        F.min(F.struct("started_at", "run_id")).alias("_first"), F.count(F.lit(1)).alias("failed_runs"), F.first("_end").alias("_end"))
    resolved_at = F.col("_end.ended_at")
    return outages.select(
        "_first.run_id", *JOB, F.col("_first.started_at").alias("opened_at"), "failed_runs", F.col("_end").isNotNull().alias("resolved"),
        resolved_at.alias("resolved_at"), ((F.unix_micros(resolved_at) - F.unix_micros("_first.started_at")) / 60e6).alias("minutes_to_resolve"))


def backfill_plan(runs: DataFrame) -> DataFrame:
    """Longest unbroken ranges of days on which a job was due but never succeeded.

    A job is due from its first run date to the last run date of its workspace;
    days without any run are missed too.
    """
    days = runs.groupBy(*JOB, "run_date").agg(F.count(F.lit(1)).alias("attempts"), F.max(F.col("status") == "Succeeded").alias("_done"))
    last = runs.groupBy("workspace").agg(F.max("run_date").alias("_last"))
    due = days.groupBy(*JOB).agg(F.min("run_date").alias("_first")).join(last, "workspace").select(
        *JOB, F.explode(F.sequence("_first", "_last")).alias("run_date"))
    missed = due.join(days, [*JOB, "run_date"], "left").filter(~F.coalesce("_done", F.lit(False)))
    # Days minus their rank stay the same through an unbroken range.
    rank = F.row_number().over(Window.partitionBy(*JOB).orderBy("run_date"))
    return missed.withColumn("_range", F.date_sub("run_date", rank)).groupBy(*JOB, "_range").agg(
        F.min("run_date").alias("from_date"), F.max("run_date").alias("to_date"), F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("attempts").isNull()).alias("silent_days"), F.coalesce(F.sum("attempts"), F.lit(0)).alias("attempts")).drop("_range")


def run_job_incidents(spark: SparkSession, root: str) -> DataFrame:
    return incidents(Lake(spark, root).job_runs)


def run_job_backfill_plan(spark: SparkSession, root: str) -> DataFrame:
    return backfill_plan(Lake(spark, root).job_runs)


# Reference SQL (DuckDB) over the run log registered as a view.
JOB_INCIDENTS_SQL = """
WITH f AS (
  SELECT *, (SELECT min((s.started_at, s.run_id)) FROM job_runs s WHERE s.workspace = r.workspace AND s.job_name = r.job_name
             AND s.status = 'Succeeded' AND (s.started_at, s.run_id) > (r.started_at, r.run_id)) AS next_success
  FROM job_runs r WHERE status = 'Failed'
), g AS (
  SELECT workspace, job_name, next_success, arg_min(run_id, (started_at, run_id)) AS run_id, min(started_at) AS opened_at, count(*) AS failed_runs
  FROM f GROUP BY ALL
)
SELECT g.run_id, g.workspace, g.job_name, g.opened_at, g.failed_runs, s.run_id IS NOT NULL AS resolved, s.ended_at AS resolved_at,
       epoch_us(s.ended_at) / 60e6 - epoch_us(g.opened_at) / 60e6 AS minutes_to_resolve
FROM g LEFT JOIN job_runs s ON s.run_id = g.next_success[2]
"""

JOB_BACKFILL_PLAN_SQL = """
WITH due AS (
  SELECT j.workspace, j.job_name, CAST(unnest(generate_series(j.first, w.last, INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT workspace, job_name, min(run_date) AS first FROM job_runs GROUP BY ALL) j
  JOIN (SELECT workspace, max(run_date) AS last FROM job_runs GROUP BY ALL) w USING (workspace)
), missed AS (
  SELECT d.*, (SELECT count(*) FROM job_runs r WHERE r.workspace = d.workspace AND r.job_name = d.job_name AND r.run_date = d.day) AS runs
  FROM due d WHERE NOT EXISTS (SELECT 1 FROM job_runs r WHERE r.workspace = d.workspace AND r.job_name = d.job_name
                               AND r.run_date = d.day AND r.status = 'Succeeded')
), marked AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY workspace, job_name ORDER BY day) AS INTEGER) AS island FROM missed
)
SELECT workspace, job_name, min(day) AS from_date, max(day) AS to_date, count(*) AS days, count(*) FILTER (WHERE runs = 0) AS silent_days,
       CAST(sum(runs) AS BIGINT) AS attempts
FROM marked GROUP BY workspace, job_name, island
"""
