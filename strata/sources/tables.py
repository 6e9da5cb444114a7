"""Reading the lake's stored tables.

Each table is a Parquet dataset ``<root>/<name>.parquet``.  Reads are plain
``spark.read.parquet`` so that Catalyst prunes columns and pushes filters into
the scan; callers select only what they use.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the three daily deliveries, as DDL.  Landing reads files
# with these schemas and never infers types.
ORDER_SCHEMA = ("order_id STRING, order_line_id INT, order_date DATE, customer_id STRING, product_id STRING, "
                "quantity INT, amount DECIMAL(12,2), region STRING")
CUSTOMER_SCHEMA = "customer_id STRING, name STRING, city STRING, region STRING, email STRING"
PRODUCT_SCHEMA = "product_id STRING, product_name STRING, category STRING, unit_price DECIMAL(12,2)"

# Columns every delivery must carry; rows missing them still land, but the
# raw layer counts them.
ORDER_REQUIRED = ["order_id", "order_line_id", "order_date", "customer_id", "product_id"]

AUDIT_COLUMNS = ["_ingest_ts", "_source_file", "_batch_date"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table of the lake."""
    return spark.read.parquet(table_path(root, name))


# Conditions of a folder that nothing was written to yet; any other error is one.
NOTHING_YET = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_written(spark: SparkSession, path: str, **options: str) -> DataFrame | None:
    """A stored Parquet folder, or None before its first write."""
    try:
        return spark.read.options(**options).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() not in NOTHING_YET:
            raise
        return None


class Lake:
    """Lazy accessors for the tables under one root folder.

    The lake stores UTC instants and its days are UTC days, so the session
    time zone is pinned to UTC for every job that reads it.
    """

    def __init__(self, spark: SparkSession, root: str):
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def order_lines(self) -> DataFrame:
        return self.table("order_lines")

    @property
    def customer_feed(self) -> DataFrame:
        return self.table("customer_feed")

    @property
    def product_feed(self) -> DataFrame:
        return self.table("product_feed")

    @property
    def landing_lines(self) -> DataFrame:
        return self.table("landing_lines")

    @property
    def order_events(self) -> DataFrame:
        return self.table("order_events")

    @property
    def account_changes(self) -> DataFrame:
        return self.table("account_changes")

    @property
    def device_readings(self) -> DataFrame:
        return self.table("device_readings")

    @property
    def job_runs(self) -> DataFrame:
        return self.table("job_runs")

    @property
    def graph_vertices(self) -> DataFrame:
        return self.table("graph_vertices")

    @property
    def graph_edges(self) -> DataFrame:
        return self.table("graph_edges")

    @property
    def order_docs(self) -> DataFrame:
        return self.table("order_docs")
