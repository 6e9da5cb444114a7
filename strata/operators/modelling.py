"""Dimensional-modelling building blocks beyond the customer and product dimensions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import stable_bigint_key
from strata.operators.windows import global_row_number


def date_spine(spark: SparkSession, start: dt.date, end: dt.date, fiscal_start_month: int = 1) -> DataFrame:
    """Gap-free calendar with keys, calendar parts and fiscal year and quarter."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"))
    shifted = F.add_months("date", 12 - fiscal_start_month + 1) if fiscal_start_month != 1 else F.col("date")
    return days.select(
        "date", (F.year("date") * 10000 + F.month("date") * 100 + F.dayofmonth("date")).alias("date_key"),
        F.year("date").alias("year"), F.quarter("date").alias("quarter"), F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"), F.dayofweek("date").alias("day_of_week"),
        F.weekofyear("date").alias("iso_week"), F.year(shifted).alias("fiscal_year"),
        F.quarter(shifted).alias("fiscal_quarter"))


def assign_sequence(dim: DataFrame, new_rows: DataFrame, key: str, id_col: str) -> DataFrame:
    """Integer ids for keys not yet in ``dim``, continuing from its current maximum.

    New keys are numbered table-wide by key order without a single-partition
    window; only the current maximum reaches the driver.
    """
    fresh = new_rows.select(key).distinct().join(dim.select(key), key, "left_anti")
    top = dim.agg(F.max(id_col)).first()[0] or 0
    numbered = global_row_number(fresh, [F.col(key)])
    return numbered.select(key, (F.col("position") + F.lit(top)).cast("bigint").alias(id_col))


def accumulating_snapshot(events: DataFrame, key: Sequence[str], step: str, time: str,
                          milestones: Sequence[str]) -> DataFrame:
    """One row per process with the first time of each milestone (NULL when not reached)."""
    aggs = [F.min(F.when(F.col(step) == m, F.col(time))).alias(m) for m in milestones]
    return events.groupBy(*key).agg(*aggs)


def junk_dimension(df: DataFrame, flags: Sequence[str], key: str = "junk_key") -> DataFrame:
    """Distinct combinations of low-cardinality flags with a stable key."""
    combos = df.select(*flags).distinct()
    return combos.select(stable_bigint_key(*flags).alias(key), *flags)


def mini_dimension(df: DataFrame, bands: dict[str, Column], key: str = "mini_key") -> DataFrame:
    """Banded fast-changing attributes as their own small dimension with a stable key."""
    banded = df.select(*[c.alias(n) for n, c in bands.items()]).distinct()
    return banded.select(stable_bigint_key(*bands).alias(key), *bands)


def functional_dependency_violations(df: DataFrame, determinant: Sequence[str], dependents: Sequence[str]) -> DataFrame:
    """Determinant values that map to more than one combination of dependents."""
    combos = df.select(*determinant, F.struct(*dependents).alias("_dep")).distinct()
    return combos.groupBy(*determinant).agg(F.count(F.lit(1)).alias("variants")).filter("variants > 1")


def normalize(df: DataFrame, determinant: Sequence[str], dependents: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split a dependency into its own table after checking it holds; returns (remaining, lookup)."""
    if functional_dependency_violations(df, determinant, dependents).limit(1).count():
        raise ValueError(f"{list(determinant)} does not determine {list(dependents)}")
    lookup = df.select(*determinant, *dependents).distinct()
    return df.drop(*dependents), lookup


def role_playing(fact: DataFrame, dim: DataFrame, key: str, roles: dict[str, str]) -> DataFrame:
    """Join one dimension several times, once per role, with its columns prefixed by the role."""
    out = fact
    for role, fk in roles.items():
        d = dim.select(*[F.col(c).alias(f"{role}_{c}") for c in dim.columns])
        out = out.join(d, out[fk] == d[f"{role}_{key}"], "left").drop(f"{role}_{key}")
    return out


def drill_across(facts: dict[str, tuple[DataFrame, Column]], by: Sequence[str]) -> DataFrame:
    """Compare facts over conformed dimensions: aggregate each to ``by``, then full-join them.

    ``facts`` maps an output column to (fact table, aggregate).  Groups absent
    from a fact get NULL for its measure; NULL dimension values match each other.
    """
    out = None
    names: list[str] = []
    for i, (name, (df, agg)) in enumerate(facts.items()):
        g = df.groupBy(*by).agg(agg.alias(name)).select(*[F.col(c).alias(f"_g{i}_{c}") for c in by], name)
        if out is None:
            out = g.select(*[F.col(f"_g{i}_{c}").alias(c) for c in by], name)
            names.append(name)
            continue
        cond = None
        for c in by:
            e = F.col(c).eqNullSafe(F.col(f"_g{i}_{c}"))
            cond = e if cond is None else cond & e
        j = out.join(g, cond, "full")
        out = j.select(*[F.coalesce(F.col(c), F.col(f"_g{i}_{c}")).alias(c) for c in by], *names, name)
        names.append(name)
    return out


def measure(fact: DataFrame, by: Sequence[str], filters: dict[str, Column], defs: dict[str, Column]) -> DataFrame:
    """Measures grouped by ``by`` under the named filters (all applied)."""
    cond = F.lit(True)
    for c in filters.values():
        cond = cond & F.coalesce(c, F.lit(False))
    return fact.filter(cond).groupBy(*by).agg(*[d.alias(n) for n, d in defs.items()])


def measure_override(fact: DataFrame, by: Sequence[str], filters: dict[str, Column], defs: dict[str, Column],
                     override: str, drop_by: Sequence[str]) -> DataFrame:
    """The measures with one filter replaced (removed) and its column left out of the grouping, joined back.

    This is how a share of a total is formed: the total is the same measure
    without the category's filter and grouping.
    """
    base = measure(fact, by, filters, defs)
    coarse_by = [c for c in by if c not in drop_by]
    kept = {k: v for k, v in filters.items() if k != override}
    total = measure(fact, coarse_by, kept, defs)
    total = total.select(*coarse_by, *[F.col(n).alias(f"{n}_all") for n in defs])
    if not coarse_by:
        row = total.first()
        return base.select("*", *[F.lit(row[f"{n}_all"]).alias(f"{n}_all") for n in defs])
    cond = None
    for c in coarse_by:
        e = base[c].eqNullSafe(total[c])
        cond = e if cond is None else cond & e
    return base.join(total, cond, "left").select(base["*"], *[total[f"{n}_all"] for n in defs])
