"""Delivered CSV files, before parsing: typed rows with quarantine, delivery checks and re-send detection.

Files arrive as text lines (one row per line).  Each file's first line is its
header and names the fields, so a file with swapped columns still parses by
name.  Parsing runs in the JVM with ``from_csv``; nothing is inferred.  A
header is joined to its file's lines on the delivery id with hot deliveries
spread over sub-keys, so one huge file does not become one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.functions.columns import WHITE_SPACE, upper_trim
from strata.operators.dedupe import keep_greatest
from strata.operators.joins import skew_safe_join
from strata.plans.clean import order_rules
from strata.session import scratch_dir
from strata.sources.tables import Lake, read_written

EXPECTED_HEADER = "order_id,order_line_id,order_date,customer_id,product_id,quantity,amount,region"
FIELDS = EXPECTED_HEADER.split(",")
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
_QUOTED = r'"[^"]*"'


def field_count(line: Column) -> Column:
    """Number of comma-separated fields, commas inside double quotes not counting."""
    return F.size(F.split(F.regexp_replace(line, _QUOTED, "q"), ",", -1))


def split_fields(line: Column, width: int) -> Column:
    """The first ``width`` of the line's fields as an array of strings (quotes removed, empty fields NULL)."""
    schema = ", ".join(f"f{i} STRING" for i in range(width))
    parsed = F.from_csv(line, schema, CSV_OPTIONS)
    return F.array(*[parsed.getField(f"f{i}") for i in range(width)])


INT_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _typed(value: Column, kind: str) -> tuple[Column, Column]:
    """(typed value, failed) for a raw field; empty or NULL fields are NULL and never fail."""
    v = F.trim(value, F.lit(WHITE_SPACE))
    empty = value.isNull() | (v == "")
    if kind == "int":
        ok = v.rlike(INT_PATTERN)
        typed = F.when(ok, v.try_cast("int"))
    elif kind == "decimal":
        ok = v.rlike(DECIMAL_PATTERN)
        typed = F.when(ok, v.try_cast("decimal(12,2)"))
    else:
        ok = v.rlike(DATE_PATTERN)
        typed = F.when(ok, F.try_to_date(v, "yyyy-MM-dd"))
    failed = ~empty & typed.isNull()
    return F.when(~empty, typed), failed


TYPES = {"order_line_id": "int", "quantity": "int", "amount": "decimal", "order_date": "date"}


def header_width(landing: DataFrame) -> int:
    """Fields of the widest header line, so that no delivered column is left out."""
    return landing.filter(F.col("line_no") == 1).agg(F.max(field_count(F.col("line")))).first()[0] or 1


def parsed_lines(landing: DataFrame, deliveries: DataFrame | None = None) -> DataFrame:
    """Every non-empty data line with its fields mapped through its file's header, plus failure reasons.

    Adds the typed columns, ``field_count``, ``header_ok``, ``same_columns``
    and ``reasons`` (empty when the line loads).  Only lines of ``deliveries``
    are parsed if given; the join to the headers leaves out the others.
    """
    width = header_width(landing)
    heads = landing if deliveries is None else landing.join(deliveries.select("delivery_id"), "delivery_id", "left_semi")
    head = heads.filter(F.col("line_no") == 1).select(
        "delivery_id", F.col("line").alias("_header"),
        split_fields(F.col("line"), width).alias("_names"), field_count(F.col("line")).alias("_hn"))
    data = landing.filter((F.col("line_no") > 1) & (F.col("line") != ""))
    data = data.select("delivery_id", "file_name", "line_no", "line", split_fields(F.col("line"), width).alias("_f"),
                       field_count(F.col("line")).alias("field_count"))
    joined = skew_safe_join(data, head, ["delivery_id"], how="inner", spread_by=["line_no"])
    cols = {}
    fails = {}
    for name in FIELDS:
        pos = F.array_position(F.col("_names"), name)
        value = F.element_at(F.col("_f"), pos.cast("int"))
        raw = F.when((pos > 0) & (value != ""), value)
        if name in TYPES:
            cols[name], fails[name] = _typed(raw, TYPES[name])
        else:
            cols[name] = raw
    ragged = F.col("field_count") != F.col("_hn")
    reasons = [F.when(ragged, F.lit("field_count"))]
    reasons += [F.when(~ragged & fails[n], F.lit(f"bad_{n}")) for n in FIELDS if n in fails]
    names_sorted = F.array_sort(F.filter(F.col("_names"), lambda x: x.isNotNull()))
    expected_sorted = F.array_sort(F.array(*[F.lit(n) for n in FIELDS]))
    out = joined.select("delivery_id", "file_name", "line_no", "line", "field_count",
                        (F.col("_header") == EXPECTED_HEADER).alias("header_ok"),
                        ((F.col("_hn") == len(FIELDS)) & (names_sorted == expected_sorted)).alias("same_columns"),
                        *[c.alias(n) for n, c in cols.items()],
                        F.filter(F.array(*reasons), lambda x: x.isNotNull()).alias("reasons"))
    return out


def good_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.size("reasons") == 0).select(
        "delivery_id", "file_name", "line_no", "order_id", F.col("order_line_id").cast("int"), "order_date",
        "customer_id", "product_id", F.col("quantity").cast("int"), "amount", "region")


def bad_rows(parsed: DataFrame) -> DataFrame:
    """Quarantine: rejected lines with their raw text and reasons."""
    return parsed.filter(F.size("reasons") > 0).select("delivery_id", "file_name", "line_no", "line", "reasons")


def delivery_checks(landing: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per delivery: header checks, data, ragged and empty lines, rows loaded and rejected."""
    files = landing.groupBy("delivery_id").agg(
        F.first("file_name").alias("file_name"),
        F.max(F.when(F.col("line_no") == 1, F.col("line") == EXPECTED_HEADER)).alias("header_ok"),
        F.count_if((F.col("line_no") > 1) & (F.col("line") != "")).alias("data_lines"),
        F.count_if((F.col("line_no") > 1) & (F.col("line") != "") & (field_count(F.col("line")) != len(FIELDS)))
        .alias("ragged_lines"),
        F.count_if(F.col("line") == "").alias("empty_lines"))
    heads = parsed.groupBy("delivery_id").agg(F.max("same_columns").alias("_same"),
                                              F.count_if(F.size("reasons") == 0).alias("rows_loaded"))
    header_names = landing.filter(F.col("line_no") == 1).select(
        "delivery_id", F.array_sort(F.filter(split_fields(F.col("line"), header_width(landing)),
                                             lambda x: x.isNotNull())).alias("_hn"),
        field_count(F.col("line")).alias("_hc"))
    expected_sorted = F.array_sort(F.array(*[F.lit(n) for n in FIELDS]))
    j = files.join(header_names, "delivery_id", "left").join(heads, "delivery_id", "left")
    loaded = F.coalesce("rows_loaded", F.lit(0)).cast("bigint")
    return j.select("delivery_id", "file_name", F.coalesce("header_ok", F.lit(False)).alias("header_ok"),
                    F.coalesce((F.col("_hc") == len(FIELDS)) & (F.col("_hn") == expected_sorted), F.lit(False))
                    .alias("same_columns"),
                    "data_lines", "ragged_lines", "empty_lines", loaded.alias("rows_loaded"),
                    (F.col("data_lines") - loaded).alias("rows_rejected"))


def content_fingerprints(landing: DataFrame) -> DataFrame:
    """Per delivery: line count and two independent order-aware hash sums of its lines.

    Each line is hashed with its number, so the sums identify the content in
    order without gathering a file's lines in one place.
    """
    h1 = F.xxhash64("line_no", "line").cast("decimal(38,0)")
    h2 = F.conv(F.substring(F.sha2(F.concat_ws("|", F.col("line_no").cast("string"), F.col("line")), 256), 1, 15),
                16, 10).cast("decimal(38,0)")
    return landing.groupBy("delivery_id").agg(
        F.first("file_name").alias("file_name"), F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("line_count"), F.sum(h1).alias("_h1"), F.sum(h2).alias("_h2"))


def resend_decisions(landing: DataFrame) -> DataFrame:
    """Per delivery: whether an earlier delivery of the same file name had identical content.

    Deliveries with the same name, line count and fingerprints form a class;
    the earliest one (smaller received_at, then smaller delivery id) is the
    original.  Every later member is confirmed line by line against it, so a
    re-send is only declared on identical content, and members are compared
    with one original rather than with each other.
    """
    fp = content_fingerprints(landing)
    cls = Window.partitionBy("file_name", "line_count", "_h1", "_h2").orderBy("received_at", "delivery_id")
    fp = fp.withColumn("_first", F.first("delivery_id").over(cls))
    members = fp.filter(F.col("_first") != F.col("delivery_id")).select(
        F.col("delivery_id").alias("_d"), "_first", F.col("line_count").alias("_n"))
    la = landing.select(F.col("delivery_id").alias("_d"), "line_no", F.col("line").alias("_la"))
    lb = landing.select(F.col("delivery_id").alias("_first"), "line_no", F.col("line").alias("_lb"))
    pair_lines = members.join(la, "_d").join(lb, ["_first", "line_no"], "left")
    confirmed = (pair_lines.groupBy("_d", "_n").agg(F.count_if(F.col("_la") == F.col("_lb")).alias("_same"))
                 .filter(F.col("_same") == F.col("_n")).select("_d").withColumn("_resend", F.lit(True)))
    out = fp.join(confirmed, fp.delivery_id == confirmed._d, "left")
    resend = F.coalesce("_resend", F.lit(False))
    return out.select("delivery_id", "file_name", "received_at", "line_count", resend.alias("is_resend"),
                      (~resend).alias("load"))


def record_load_log(decisions: DataFrame, fingerprints: DataFrame, log_path: str) -> None:
    """Append the names and content checksums of files loaded since the last call to the load log."""
    loaded = decisions.filter("load").select("delivery_id")
    logged = read_written(decisions.sparkSession, log_path)
    if logged is not None:
        loaded = loaded.join(logged.select("delivery_id"), "delivery_id", "left_anti").checkpoint()
    fingerprints.join(loaded, "delivery_id").select(
        "file_name", "delivery_id", "received_at", "line_count",
        F.sha2(F.concat_ws("|", F.col("_h1").cast("string"), F.col("_h2").cast("string")), 256).alias("checksum")
    ).write.mode("append").parquet(log_path)


def current_versions(landing: DataFrame) -> DataFrame:
    """Per file name the delivery that counts: received last, then with the greatest id."""
    latest = F.max(F.struct("received_at", "delivery_id")).alias("latest")
    return landing.groupBy("file_name").agg(latest).select("file_name", "latest.delivery_id", "latest.received_at")


class CurrentFileLoad:
    """Clean order lines from delivered files, where a corrected file replaces its earlier version whole.

    A merge by key would keep lines that only the earlier version held.  Here
    the versions are picked first, and everything else follows from the lines
    of the picked ones, so the order in which files arrive does not matter.
    ``run`` writes the clean table and the quarantine below ``target``.
    """

    def __init__(self, landing: DataFrame, target: str):
        self.landing = landing
        self.spark = landing.sparkSession
        self.versions = current_versions(landing)
        self.parsed_path, self.clean_path, self.quarantine_path = (f"{target}/{part}" for part in ("parsed", "clean", "quarantine"))

    def run(self) -> "CurrentFileLoad":
        rules = order_rules() | {"order_id_null": F.col("order_id").isNotNull(), "order_line_id_null": F.col("order_line_id").isNotNull()}
        broken = F.filter(F.array(*[F.when(~rule, F.lit(name)) for name, rule in rules.items()]), lambda x: x.isNotNull())
        parsed = parsed_lines(self.landing, self.versions)
        reasons = F.when(F.size("reasons") > 0, F.col("reasons")).otherwise(broken)
        (parsed.withColumn("reasons", reasons).withColumn("region", upper_trim("region"))
         .select("delivery_id", "file_name", "line_no", "line", *FIELDS, "reasons").write.mode("overwrite").parquet(self.parsed_path))
        lines = self.spark.read.parquet(self.parsed_path)
        lines.filter(F.size("reasons") > 0).select("delivery_id", "file_name", "line_no", "line", "reasons").write.mode(
            "overwrite").parquet(self.quarantine_path)
        received = self.versions.select("delivery_id", "received_at")
        good = lines.filter(F.size("reasons") == 0).join(received, "delivery_id").select(*FIELDS, "file_name", "line_no", "received_at", "delivery_id")
        order = [F.col("received_at"), F.col("delivery_id"), F.col("line_no")]
        (keep_greatest(good, ["order_id", "order_line_id"], order)
         .select(*[F.col(c).cast("int") if c in ("order_line_id", "quantity") else F.col(c) for c in FIELDS], "file_name", "line_no")
         .write.mode("overwrite").parquet(self.clean_path))
        return self

    def clean(self) -> DataFrame:
        return self.spark.read.parquet(self.clean_path)

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(self.quarantine_path)

    def report(self) -> DataFrame:
        """Per counted file: its data lines, and how many were loaded, superseded by other files' lines, or quarantined."""
        is_data = (F.col("line_no") > 1) & (F.col("line") != "")
        delivered = self.landing.filter(is_data).join(self.versions.select("delivery_id"), "delivery_id", "left_semi").groupBy("file_name").agg(
            F.count(F.lit(1)).alias("data_lines"))
        valid = self.spark.read.parquet(self.parsed_path).groupBy("file_name").agg(F.count_if(F.size("reasons") == 0).alias("valid"))
        counts = [frame.groupBy("file_name").agg(F.count(F.lit(1)).alias(name))
                  for frame, name in ((self.clean(), "loaded"), (self.quarantine(), "quarantined"))]
        out = self.versions.select("file_name")
        for part in (delivered, valid, *counts):
            out = out.join(part, "file_name", "left")
        n = {c: F.coalesce(c, F.lit(0)) for c in ("data_lines", "valid", "loaded", "quarantined")}
        return out.select("file_name", n["data_lines"].alias("data_lines"), n["loaded"].alias("loaded"),
                          (n["valid"] - n["loaded"]).alias("superseded"), n["quarantined"].alias("quarantined"))


# ---- queries over one lake folder -------------------------------------------------------------

def run_parse_csv_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return good_rows(parsed_lines(Lake(spark, root).landing_lines))


def run_check_deliveries(spark: SparkSession, root: str) -> DataFrame:
    landing = Lake(spark, root).landing_lines
    return delivery_checks(landing, parsed_lines(landing))


def run_skip_resent_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Decides per delivered file and logs what it loads."""
    landing = Lake(spark, root).landing_lines
    path = scratch_dir(spark, "load-decisions")
    resend_decisions(landing).write.parquet(f"{path}/decisions")
    decisions = spark.read.parquet(f"{path}/decisions")
    record_load_log(decisions, content_fingerprints(landing), f"{path}/log")
    return decisions


def run_orders_from_landed_files(spark: SparkSession, root: str) -> DataFrame:
    return CurrentFileLoad(Lake(spark, root).landing_lines, scratch_dir(spark, "orders-from-files")).run().clean()


# ---- reference SQL (DuckDB) over the raw tables registered as views -------------------------

SKIP_RESENT_DELIVERIES_SQL = """
WITH c AS (SELECT delivery_id, any_value(file_name) AS file_name, min(received_at) AS received_at,
                  count(*) AS line_count, list(line ORDER BY line_no) AS content
           FROM landing_lines GROUP BY 1),
r AS (SELECT a.delivery_id, a.file_name, a.received_at, a.line_count,
             EXISTS (SELECT 1 FROM c b WHERE b.file_name = a.file_name AND b.content = a.content
                     AND (b.received_at < a.received_at OR (b.received_at = a.received_at
                          AND b.delivery_id < a.delivery_id))) AS is_resend
      FROM c a)
SELECT delivery_id, file_name, received_at, line_count, is_resend, NOT is_resend AS load FROM r
"""
