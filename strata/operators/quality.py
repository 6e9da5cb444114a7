"""Row-level rules: quarantine and expectations share one scan of the input."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.functions.columns import sorted_name_array

FAILED = "_failed_rules"


def tag_failures(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Add the sorted array of names of failed rules.

    Each rule is a condition a good row satisfies.  A rule whose result is NULL
    counts as failed, so no row escapes both sides of the split.
    """
    fails = {name: ~F.coalesce(cond, F.lit(False)) for name, cond in rules.items()}
    return df.withColumn(FAILED, sorted_name_array(fails))


def passes_all(rules: dict[str, Column]) -> Column:
    """TRUE when every rule holds; a NULL rule result fails."""
    ok = F.lit(True)
    for cond in rules.values():
        ok = ok & F.coalesce(cond, F.lit(False))
    return ok


def split_good_bad(df: DataFrame, rules: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
    """Good rows (no rule failed) and bad rows with their failed rule names.

    The good side is a plain filter; rule names are only built for bad rows.
    """
    ok = passes_all(rules)
    good = df.filter(ok)
    bad = tag_failures(df.filter(~ok), rules)
    return good, bad


@dataclass(frozen=True)
class Expectation:
    name: str
    action: str  # 'warn', 'drop' or 'fail'
    condition: Column  # TRUE for a passing row; NULL is a violation


class ExpectationFailed(Exception):
    pass


def expectation_counts(df: DataFrame, expectations: list[Expectation]) -> DataFrame:
    """One row per expectation with checked rows, violations, pass flag and dropped rows.

    All counts come from one aggregation over the input.  ``rows_dropped``
    counts rows failing any drop rule and appears on drop rows only.
    """
    aggs = [F.count(F.lit(1)).alias("_checked")]
    for i, e in enumerate(expectations):
        aggs.append(F.count_if(~F.coalesce(e.condition, F.lit(False))).alias(f"_v{i}"))
    drops = [e.condition for e in expectations if e.action == "drop"]
    if drops:
        any_drop = F.lit(False)
        for c in drops:
            any_drop = any_drop | ~F.coalesce(c, F.lit(False))
        aggs.append(F.count_if(any_drop).alias("_dropped"))
    else:
        aggs.append(F.lit(None).cast("bigint").alias("_dropped"))
    totals = df.agg(*aggs)
    rows = [F.struct(F.lit(e.name).alias("expectation"), F.lit(e.action).alias("action"),
                     F.col(f"_v{i}").alias("violations"),
                     (F.col("_dropped") if e.action == "drop" else F.lit(None).cast("bigint")).alias("rows_dropped"))
            for i, e in enumerate(expectations)]
    return (totals.select("_checked", F.explode(F.array(*rows)).alias("e"))
            .select(F.col("e.expectation").alias("expectation"), F.col("e.action").alias("action"),
                    F.col("_checked").alias("rows_checked"), F.col("e.violations").alias("violations"),
                    (F.col("e.violations") == 0).alias("passed"), F.col("e.rows_dropped").alias("rows_dropped")))


def enforce(df: DataFrame, expectations: list[Expectation]) -> tuple[DataFrame, DataFrame]:
    """Apply expectations before a write: raise on a failed 'fail' rule, drop 'drop' violators.

    Returns the rows to write and the per-expectation report.  The report is
    computed once (a small aggregate) and checked before anything is written.
    """
    report = expectation_counts(df, expectations).cache()
    failing = [r["expectation"] for r in report.filter("action = 'fail' AND NOT passed").collect()]
    if failing:
        raise ExpectationFailed(f"fail expectations violated: {', '.join(sorted(failing))}")
    keep = F.lit(True)
    for e in expectations:
        if e.action == "drop":
            keep = keep & F.coalesce(e.condition, F.lit(False))
    return df.filter(keep), report


def null_rates(df: DataFrame, cols: list[str], max_rate: float = 0.0) -> DataFrame:
    """NULL count and rate per column against a limit, from one aggregation."""
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.count_if(F.col(c).isNull()).alias(c) for c in cols]
    t = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in cols]
    out = t.select("_n", F.explode(F.array(*rows)).alias("r"))
    rate = F.when(F.col("_n") > 0, F.col("r.nulls") / F.col("_n"))
    return out.select(F.col("r.column_name").alias("column_name"), F.col("r.nulls").alias("nulls"),
                      rate.alias("null_rate"), (F.coalesce(rate, F.lit(0.0)) <= max_rate).alias("passed"))


def repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys that occur more than once, with their counts."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1")


def invalid_values(df: DataFrame, col: str, allowed: list | None = None, bounds: tuple | None = None,
                   pattern: str | None = None) -> DataFrame:
    """Rows whose value is outside a set, a closed range or a pattern (NULLs are not checked here)."""
    ok = F.lit(True)
    if allowed is not None:
        ok = ok & F.col(col).isin(*allowed)
    if bounds is not None:
        ok = ok & F.col(col).between(*bounds)
    if pattern is not None:
        ok = ok & F.col(col).rlike(pattern)
    return df.filter(F.col(col).isNotNull() & ~F.coalesce(ok, F.lit(False)))


def missing_references(child: DataFrame, parent: DataFrame, on: list[str]) -> DataFrame:
    """Child rows whose non-NULL foreign key has no parent row."""
    cond = F.lit(True)
    for c in on:
        cond = cond & F.col(c).isNotNull()
    return child.filter(cond).join(parent.select(*on).distinct(), on, "left_anti")


def distribution_shifts(profile: DataFrame, batch: str, metrics: list[str], lookback: int = 7,
                        ratio: float = 3.0) -> DataFrame:
    """Per batch, metrics more than ``ratio`` times (or under 1/``ratio`` of) their trailing mean.

    ``profile`` has one row per batch, so the ordered window over it stays small.
    """
    w = Window.orderBy(batch).rowsBetween(-lookback, -1)
    out = profile
    flags = []
    for m in metrics:
        mean = F.avg(m).over(w)
        out = out.withColumn(f"{m}_trailing", mean)
        flag = F.when(F.col(f"{m}_trailing") > 0, (F.col(m) > ratio * F.col(f"{m}_trailing"))
                      | (F.col(m) * ratio < F.col(f"{m}_trailing"))).otherwise(F.lit(False))
        out = out.withColumn(f"{m}_shifted", F.coalesce(flag, F.lit(False)))
        flags.append(F.col(f"{m}_shifted"))
    anyflag = F.lit(False)
    for f in flags:
        anyflag = anyflag | f
    return out.withColumn("shifted", anyflag)


def standardize(df: DataFrame, sentinels: dict[str, list[str]] | None = None, upper: list[str] = (),
                lower: list[str] = (), trim: list[str] = (), casts: dict[str, str] | None = None,
                rename: dict[str, str] | None = None) -> DataFrame:
    """One generated projection: placeholder strings to NULL, trim and case-fold, cast, tidy names.

    ``casts`` use ``try_cast`` so a bad value becomes NULL here; use
    ``cast_or_quarantine`` to keep such rows apart instead.
    """
    sentinels = sentinels or {}
    casts = casts or {}
    rename = rename or {}
    cols = []
    for c in df.columns:
        e = F.col(c)
        if c in sentinels:
            e = F.when(~F.trim(e).isin(*sentinels[c]), e)
        if c in trim or c in upper or c in lower:
            e = F.trim(e)
        if c in upper:
            e = F.upper(e)
        if c in lower:
            e = F.lower(e)
        if c in casts:
            e = e.try_cast(casts[c])
        cols.append(e.alias(rename.get(c, c)))
    return df.select(*cols)


def cast_or_quarantine(df: DataFrame, types: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """Cast columns; a row is bad when an input is non-NULL but its cast is NULL.

    Returns (typed good rows, raw bad rows with the sorted names of the columns that failed).
    """
    failed = {c: F.col(c).isNotNull() & F.col(c).try_cast(t).isNull() for c, t in types.items()}
    tagged = df.withColumn(FAILED, sorted_name_array(failed))
    good = tagged.filter(F.size(FAILED) == 0).drop(FAILED)
    good = good.select(*[F.col(c).try_cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])
    return good, tagged.filter(F.size(FAILED) > 0)


@dataclass(frozen=True)
class DataContract:
    """What a delivery promises: typed columns, required columns, row rules and a lateness limit."""
    columns: dict[str, str]
    required: tuple[str, ...] = ()
    rules: tuple[Expectation, ...] = ()
    loaded_at: str | None = None
    max_age_hours: float | None = None
    optional_additions: bool = True


def check_contract(df: DataFrame, contract: DataContract, as_of=None) -> DataFrame:
    """One report row per check: schema (missing, retyped or unexpected columns), NULLs, rules, lateness.

    Added columns pass when the contract allows additions; a column whose type
    widened (int to bigint, float to double) passes as well.
    """
    spark = df.sparkSession
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    widen = {("int", "bigint"), ("smallint", "int"), ("smallint", "bigint"), ("float", "double")}
    rows = []
    for c, t in contract.columns.items():
        if c not in actual:
            rows.append((f"column {c}", "schema", False, f"missing (expected {t})"))
        elif actual[c] != t and (t, actual[c]) not in widen:
            rows.append((f"column {c}", "schema", False, f"type {actual[c]}, expected {t}"))
        else:
            rows.append((f"column {c}", "schema", True, actual[c]))
    for c in actual:
        if c not in contract.columns:
            rows.append((f"column {c}", "schema", contract.optional_additions, "not in contract"))
    report = spark.createDataFrame(rows, "check string, kind string, passed boolean, detail string")
    present = [c for c in contract.required if c in actual]
    parts = [report]
    if present:
        nulls = null_rates(df, present)
        parts.append(nulls.select(F.concat(F.lit("not null "), "column_name").alias("check"),
                                  F.lit("required").alias("kind"), "passed",
                                  F.concat(F.col("nulls").cast("string"), F.lit(" nulls")).alias("detail")))
    if contract.rules:
        ex = expectation_counts(df, list(contract.rules))
        parts.append(ex.select(F.col("expectation").alias("check"), F.lit("rule").alias("kind"), "passed",
                               F.concat(F.col("violations").cast("string"), F.lit(" violations")).alias("detail")))
    if contract.loaded_at and contract.max_age_hours is not None and contract.loaded_at in actual:
        newest = df.agg(F.max(contract.loaded_at).alias("n"))
        now = F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()
        age = (now.cast("double") - F.col("n").cast("double")) / 3600.0
        parts.append(newest.select(F.lit("freshness").alias("check"), F.lit("lateness").alias("kind"),
                                   F.coalesce(age <= contract.max_age_hours, F.lit(False)).alias("passed"),
                                   F.concat(F.round(age, 1).cast("string"), F.lit(" hours")).alias("detail")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconcile_totals(source: DataFrame, target: DataFrame, by: list[str], sums: list[str],
                     tolerance: float = 0.0) -> DataFrame:
    """Counts, sums and an order-independent checksum per group on both sides, and whether they agree.

    Each side is aggregated on its own and the two small results are
    full-joined, so groups present on one side only show up as disagreements.
    """
    cols = [c for c in source.columns if c in target.columns]

    def side(df: DataFrame, p: str) -> DataFrame:
        aggs = [F.count(F.lit(1)).alias(f"{p}_rows"),
                F.sum(F.xxhash64(*[F.col(c) for c in cols]).cast("decimal(38,0)")).cast("string")
                .alias(f"{p}_checksum")]
        aggs += [F.sum(c).alias(f"{p}_{c}") for c in sums]
        return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    s, t = side(source, "source"), side(target, "target")
    if by:
        cond = None
        for c in by:
            e = s[c].eqNullSafe(t[c])
            cond = e if cond is None else cond & e
        j = s.join(t, cond, "full").select(*[F.coalesce(s[c], t[c]).alias(c) for c in by],
                                             *[s[c] for c in s.columns if c not in by],
                                             *[t[c] for c in t.columns if c not in by])
    else:
        j = s.unionByName(t, allowMissingColumns=True).agg(*[F.max(c).alias(c) for c in s.columns + t.columns])
    ok = F.col("source_rows").eqNullSafe(F.col("target_rows")) & F.col("source_checksum").eqNullSafe(
        F.col("target_checksum"))
    for c in sums:
        ok = ok & F.coalesce(F.abs(F.col(f"source_{c}") - F.col(f"target_{c}")) <= tolerance,
                             F.col(f"source_{c}").isNull() & F.col(f"target_{c}").isNull())
    return j.withColumn("agrees", F.coalesce(ok, F.lit(False)))
