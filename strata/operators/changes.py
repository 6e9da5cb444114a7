"""Table changes as pure functions from old rows to new rows.

Parquet files are not updated in place: each function returns the new state,
and the caller writes it to a fresh location.  Conditions follow SQL: a row
changes only where its condition is TRUE, never where it is NULL.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, FloatType, IntegerType, LongType, ShortType


class MergeError(Exception):
    pass


def _true(cond: Column | None) -> Column:
    return F.lit(True) if cond is None else F.coalesce(cond, F.lit(False))


def update_rows(df: DataFrame, cond: Column, assignments: dict[str, Column]) -> DataFrame:
    """Rows where ``cond`` is TRUE take the new values; all others are unchanged (one projection)."""
    hit = _true(cond)
    return df.select(*[F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
                       for c in df.columns])


def delete_rows(df: DataFrame, cond: Column) -> tuple[DataFrame, DataFrame]:
    """Split into kept rows and removed rows (returned for archiving)."""
    hit = _true(cond)
    return df.filter(~hit), df.filter(hit)


def soft_delete(df: DataFrame, cond: Column, at: Column, flag: str = "is_deleted",
                stamp: str = "deleted_at") -> DataFrame:
    """Flag rows instead of removing them; readers filter on the flag."""
    base = df
    if flag not in base.columns:
        base = base.withColumn(flag, F.lit(False))
    if stamp not in base.columns:
        base = base.withColumn(stamp, F.lit(None).cast("timestamp"))
    hit = _true(cond) & ~F.col(flag)
    return update_rows(base, hit, {flag: F.lit(True), stamp: at})


def update_from(target: DataFrame, source: DataFrame, on: Sequence[str], assignments: dict[str, Column]) -> DataFrame:
    """Update target rows through a join to ``source``; a target row with several matches is an error.

    ``assignments`` may refer to source columns as ``src.<name>`` and target
    columns as ``tgt.<name>``.
    """
    keys = list(on)
    dup = source.groupBy(*keys).count().filter("count > 1").limit(1).count()
    if dup:
        raise MergeError("update source matches a target row more than once")
    t = target.alias("tgt")
    s = source.withColumn("_matched", F.lit(True)).alias("src")
    cond = None
    for k in keys:
        c = F.col(f"tgt.{k}") == F.col(f"src.{k}")
        cond = c if cond is None else cond & c
    j = t.join(s, cond, "left")
    hit = F.coalesce(F.col("src._matched"), F.lit(False))
    return j.select(*[F.when(hit, assignments[c]).otherwise(F.col(f"tgt.{c}")).alias(c) if c in assignments
                      else F.col(f"tgt.{c}").alias(c) for c in target.columns])


@dataclass(frozen=True)
class Clause:
    """One merge clause.

    ``kind`` is 'matched', 'not_matched' (source row without target) or
    'not_matched_by_source' (target row without source).  ``action`` is
    'update', 'delete' or 'insert'.  ``set`` maps target columns to
    expressions over ``src.<col>`` and ``tgt.<col>``.
    """
    kind: str
    action: str
    condition: Column | None = None
    set: dict[str, Column] = field(default_factory=dict)


def merge_rows(target: DataFrame, source: DataFrame, keys: Sequence[str], clauses: Sequence[Clause]) -> DataFrame:
    """SQL MERGE semantics as one full join: for each row the first clause whose condition holds wins.

    Duplicate source keys are an error.  A clause placed after an
    unconditional clause of the same kind could never fire and is rejected.
    """
    keys = list(keys)
    seen_unconditional = set()
    for c in clauses:
        if c.kind in seen_unconditional:
            raise MergeError(f"clause {c.kind}/{c.action} can never fire after an unconditional one")
        if c.condition is None:
            seen_unconditional.add(c.kind)
    dup = source.groupBy(*keys).count().filter("count > 1").limit(1).count()
    if dup:
        raise MergeError("merge source has repeated keys")
    t = target.withColumn("_in_t", F.lit(True)).alias("tgt")
    s = source.withColumn("_in_s", F.lit(True)).alias("src")
    cond = None
    for k in keys:
        c = F.col(f"tgt.{k}") == F.col(f"src.{k}")
        cond = c if cond is None else cond & c
    j = t.join(s, cond, "full")
    in_t = F.col("tgt._in_t").isNotNull()
    in_s = F.col("src._in_s").isNotNull()
    kinds = {"matched": in_t & in_s, "not_matched": ~in_t & in_s, "not_matched_by_source": in_t & ~in_s}
    # The index of the first clause that fires (NULL when none does).
    chosen = F.lit(None).cast("int")
    for i in reversed(range(len(clauses))):
        c = clauses[i]
        chosen = F.when(kinds[c.kind] & _true(c.condition), F.lit(i)).otherwise(chosen)
    j = j.withColumn("_clause", chosen)
    cols = []
    for col in target.columns:
        keep = F.when(in_t, F.col(f"tgt.{col}"))
        value = keep
        for i, c in enumerate(clauses):
            if c.action == "update":
                new = c.set.get(col, F.col(f"tgt.{col}"))
            elif c.action == "insert":
                new = c.set.get(col, F.col(f"src.{col}") if col in source.columns else F.lit(None))
            else:
                continue
            value = F.when(F.col("_clause") == i, new).otherwise(value)
        cols.append(value.cast(target.schema[col].dataType).alias(col))
    deleted = F.lit(False)
    for i, c in enumerate(clauses):
        if c.action == "delete":
            deleted = deleted | (F.coalesce(F.col("_clause") == i, F.lit(False)))
    exists = (in_t & ~deleted) | F.coalesce(
        F.col("_clause").isin(*[i for i, c in enumerate(clauses) if c.action == "insert"] or [-1]), F.lit(False))
    return j.filter(exists).select(*cols)


_WIDER = {IntegerType: (LongType, DecimalType, DoubleType), ShortType: (IntegerType, LongType, DoubleType),
          LongType: (DecimalType, DoubleType), FloatType: (DoubleType,)}


def _widens(old: DataType, new: DataType) -> bool:
    return any(isinstance(new, t) for t in _WIDER.get(type(old), ()))


def evolve_schema(target: DataFrame, incoming: DataFrame, allow_widening: bool = False) -> DataFrame:
    """Append ``incoming`` to ``target`` by name: new columns are NULL on old rows.

    A column whose type changes fails, unless ``allow_widening`` and the new
    type is wider (such as int to bigint), in which case both sides are cast.
    """
    t_types = {f.name: f.dataType for f in target.schema.fields}
    i_types = {f.name: f.dataType for f in incoming.schema.fields}
    t, i = target, incoming
    for name in set(t_types) & set(i_types):
        a, b = t_types[name], i_types[name]
        if a == b:
            continue
        if allow_widening and _widens(a, b):
            t = t.withColumn(name, F.col(name).cast(b))
        elif allow_widening and _widens(b, a):
            i = i.withColumn(name, F.col(name).cast(a))
        else:
            raise TypeError(f"column {name} changes type from {a.simpleString()} to {b.simpleString()}")
    return t.unionByName(i, allowMissingColumns=True)
