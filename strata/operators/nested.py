"""Nested records: flatten structs to columns and nest child rows into parents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def flatten_structs(df: DataFrame, max_depth: int = 3, sep: str = "_") -> DataFrame:
    """Expand struct columns into top-level columns (``parent_child``) down to ``max_depth`` levels.

    The projection is generated from the schema, so Spark reads only the
    nested fields that end up used.  Arrays are left in place; explode them
    one at a time with ``explode_outer`` so empty ones keep their parent row.
    """
    def walk(prefix: list[str], dtype, depth: int) -> list[Column]:
        name = sep.join(prefix)
        if isinstance(dtype, StructType) and depth < max_depth:
            out = []
            for f in dtype.fields:
                out += walk(prefix + [f.name], f.dataType, depth + 1)
            return out
        path = ".".join(f"`{p}`" for p in prefix)
        return [F.col(path).alias(name)]
    cols = []
    for f in df.schema.fields:
        cols += walk([f.name], f.dataType, 0)
    return df.select(*cols)


def array_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, ArrayType)]


def nest_children(parent: DataFrame, child: DataFrame, key: str, fields: Sequence[str], order: Sequence[str],
                  name: str = "children") -> DataFrame:
    """Embed each parent's children as a sorted array of structs (an empty array when it has none).

    The whole child set of a key is gathered, so use this where children per
    parent are bounded (lines per order); for a latest-n subset rank first.
    """
    item = F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)],
                    *[F.col(c) for c in fields if c not in order])
    g = child.groupBy(key).agg(F.sort_array(F.collect_list(item)).alias("_items"))
    keep = list(fields)
    arr = F.transform("_items", lambda x: F.struct(*[
        (x[f"_o{list(order).index(c)}"] if c in order else x[c]).alias(c) for c in keep]))
    g = g.select(key, arr.alias(name))
    out = parent.join(g, key, "left")
    empty = F.array().cast(g.schema[name].dataType)
    return out.withColumn(name, F.coalesce(F.col(name), empty))
