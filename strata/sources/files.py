"""File sources and sinks around the lake: declared-schema reads, quarantine of malformed records,
multi-folder discovery, format conversion with proof, and sized or bucketed writes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"


def read_permissive(spark: SparkSession, path: str, schema: str, fmt: str = "csv",
                    **options) -> tuple[DataFrame, DataFrame]:
    """Read with a declared schema; return (good rows, malformed rows with their raw text).

    The parsed rows, with their source file, are materialized once (cached and
    counted) before they are split, since Spark fills the corrupt-record column
    only on a full read of the rows.
    """
    reader = spark.read.schema(f"{schema}, {CORRUPT} STRING").option("mode", "PERMISSIVE").option(
        "columnNameOfCorruptRecord", CORRUPT)
    for k, v in options.items():
        reader = reader.option(k, v)
    df = reader.format(fmt).load(path).withColumn("file_path", F.col("_metadata.file_path")).cache()
    df.count()
    good = df.filter(F.col(CORRUPT).isNull()).drop(CORRUPT, "file_path")
    bad = df.filter(F.col(CORRUPT).isNotNull()).select(CORRUPT, "file_path")
    return good, bad


def read_many(spark: SparkSession, paths: Sequence[str], fmt: str = "parquet", glob: str | None = None,
              recursive: bool = False, base_path: str | None = None, schema: str | None = None) -> DataFrame:
    """Read several paths at once, optionally filtered by a file glob, recursively, or with a partition base path."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.format(fmt).load(list(paths))


def with_file_metadata(df: DataFrame) -> DataFrame:
    """Source file name, size and modification time on each row of a file-based table."""
    return df.select("*", F.col("_metadata.file_path").alias("source_file"),
                     F.col("_metadata.file_size").alias("source_size"),
                     F.col("_metadata.file_modification_time").alias("source_modified"))


def write_sized(df: DataFrame, path: str, files: int, max_records: int | None = None, fmt: str = "parquet",
                mode: str = "errorifexists") -> None:
    """Write about ``files`` output files (round-robin, even sizes), optionally capping rows per file."""
    w = df.repartition(files).write.mode(mode).format(fmt)
    if max_records:
        w = w.option("maxRecordsPerFile", max_records)
    w.save(path)


def write_bucketed(df: DataFrame, table: str, key: str, buckets: int, mode: str = "overwrite") -> None:
    """Save a catalog table hash-distributed and sorted on its join key, so joins on it skip the shuffle."""
    df.write.mode(mode).bucketBy(buckets, key).sortBy(key).saveAsTable(table)


def convert_format(df: DataFrame, target: str, fmt: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Rewrite a table in another format, keeping partitions, and prove the copy equal.

    Returns one row with row counts and order-independent checksums of both sides.
    """
    w = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(target)
    copy = df.sparkSession.read.schema(df.schema).format(fmt).load(target).select(*df.columns)

    def side(d: DataFrame, p: str):
        return d.agg(F.count(F.lit(1)).alias(f"{p}_rows"),
                     F.sum(F.xxhash64(*[F.col(c) for c in d.columns]).cast("decimal(38,0)")).cast("string")
                     .alias(f"{p}_checksum"))
    s = side(df, "source").first()
    c = side(copy, "copy").first()
    spark = df.sparkSession
    return spark.createDataFrame([(s["source_rows"], c["copy_rows"], s["source_checksum"], c["copy_checksum"],
                                   s["source_rows"] == c["copy_rows"] and s["source_checksum"] == c["copy_checksum"])],
                                 "source_rows bigint, copy_rows bigint, source_checksum string, copy_checksum string, "
                                 "equal boolean")
