"""Keeping one row per key.

``keep_greatest`` is an aggregation, not a window: Spark combines rows map-side
before the shuffle, so a key (or a group of exact copies) holding a third of
the table never lands whole in one task.  The ordering struct lists the
tie-breaking columns first and the full row last, so the survivor is always the
same row whatever the input order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_greatest(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row whose ``order`` values are greatest.

    ``order`` entries compare like a SQL ``ORDER BY ... DESC`` with NULL lowest.
    For an ascending part, pass a negated numeric form (see ``ascending``).
    Remaining ties are broken by the whole row, so the result is deterministic.
    """
    payload = [c for c in df.columns if c not in keys]
    ordered = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                       F.struct(*[F.col(c) for c in payload]).alias("_row"))
    best = F.max(ordered).alias("_best")
    return (df.groupBy(*keys).agg(best)
            .select(*keys, *[F.col(f"_best._row.{c}").alias(c) for c in payload]))


def ascending(c: Column, kind: str) -> Column:
    """Order term that makes ``keep_greatest`` prefer the smallest value of ``c``.

    ``kind`` is 'timestamp', 'date' or 'number'.  NULL stays lowest.
    """
    if kind == "timestamp":
        return -F.unix_micros(c)
    if kind == "date":
        return -F.unix_date(c)
    return -c
