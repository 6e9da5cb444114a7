"""Spark's own operators used as they are, on the lake's tables and small built rows."""

import contextlib
import datetime as dt
import io
import os
import tempfile
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf, udtf

from strata.sources import files
from strata.sources.tables import ORDER_SCHEMA, Lake


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def orders(spark, data_root):
    return Lake(spark, data_root).order_lines.select(*[c.split()[0] for c in ORDER_SCHEMA.split(", ")])


@pytest.mark.parametrize("fmt", ["csv", "json", "orc", "parquet", "xml"])
def test_formats_round_trip_with_declared_schema(spark, orders, fmt):
    path = tempfile.mkdtemp(prefix=f"strata-{fmt}-") + "/t"
    w = orders.write.format(fmt)
    if fmt == "csv":
        w = w.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
            "ignoreTrailingWhiteSpace", False)
    if fmt == "xml":
        w = w.option("rowTag", "line")
    w.save(path)
    r = spark.read.schema(ORDER_SCHEMA).format(fmt)
    if fmt == "csv":
        r = r.option("header", True)
    if fmt == "xml":
        r = r.option("rowTag", "line").option("ignoreSurroundingSpaces", False)
    assert same(r.load(path), orders)


def test_text_binary_and_metadata(spark):
    d = tempfile.mkdtemp(prefix="strata-text-")
    with open(os.path.join(d, "a.txt"), "w") as f:
        f.write("one\ntwo\n")
    with open(os.path.join(d, "b.txt"), "w") as f:
        f.write("three\n")
    assert spark.read.text(d).count() == 3
    assert spark.read.text(d, wholetext=True).count() == 2
    b = spark.read.format("binaryFile").load(d)
    assert sorted(r.length for r in b.collect()) == [6, 8]
    meta = files.with_file_metadata(spark.read.text(d))
    assert meta.select("source_file").distinct().count() == 2
    many = files.read_many(spark, [d], fmt="text", glob="a.*")
    assert many.count() == 2


def test_permissive_read_quarantines_malformed_rows(spark):
    d = tempfile.mkdtemp(prefix="strata-perm-")
    with open(os.path.join(d, "x.csv"), "w") as f:
        # made-up delivery with one row whose amount is not a number
        f.write("id,amount\n1,2.50\n2,abc\n3,4.00\n")
    good, bad = files.read_permissive(spark, d, "id INT, amount DECIMAL(12,2)", header=True)
    assert sorted(r.id for r in good.collect()) == [1, 3]
    assert [r._corrupt_record for r in bad.collect()] == ["2,abc"]


def test_partitioned_sized_and_bucketed_writes(spark, orders):
    base = tempfile.mkdtemp(prefix="strata-w-")
    orders.withColumn("month", F.date_format("order_date", "yyyy-MM")).write.partitionBy("month").parquet(
        base + "/p")
    back = spark.read.parquet(base + "/p")
    months = [r.month for r in back.select("month").distinct().limit(1).collect()]
    q = back.filter(F.col("month") == months[0])
    plan = plan_text(q)
    assert "PartitionFilters: [isnotnull(month" in plan
    files.write_sized(orders, base + "/s", files=3)
    assert len([f for f in os.listdir(base + "/s") if f.endswith(".parquet")]) == 3
    files.write_bucketed(orders, "bucketed_orders", "order_id", 4)
    files.write_bucketed(orders.select("order_id", "customer_id").distinct(), "bucketed_keys", "order_id", 4)
    j = spark.table("bucketed_orders").join(spark.table("bucketed_keys"), "order_id")
    assert "Exchange" not in plan_text(j)


def test_views_parameters_and_tables(spark, orders):
    orders.createOrReplaceTempView("orders_v")
    orders.createOrReplaceGlobalTempView("orders_g")
    n = spark.sql("SELECT count(*) AS n FROM orders_v WHERE quantity >= :q", args={"q": 2}).first().n
    assert n == orders.filter("quantity >= 2").count()
    assert spark.sql("SELECT count(*) AS n FROM IDENTIFIER(:t)", args={"t": "global_temp.orders_g"}).first().n == \
        orders.count()
    spark.sql("CREATE OR REPLACE TEMP VIEW big_orders AS SELECT * FROM orders_v WHERE amount > 100")
    assert spark.table("big_orders").count() == orders.filter("amount > 100").count()


def test_sql_functions_and_python_functions(spark, orders):
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION net(a DECIMAL(12,2), r DOUBLE) RETURNS DOUBLE "
              "RETURN a * (1 - r)")
    got = spark.sql("SELECT net(amount, 0.1) AS n FROM VALUES (CAST(10 AS DECIMAL(12,2))) AS t(amount)").first().n
    assert abs(got - 9.0) < 1e-9

    @pandas_udf("double")
    def doubled(s: pd.Series) -> pd.Series:
        return s * 2.0

    x = orders.select(doubled(F.col("amount").cast("double")).alias("d"), "amount").filter("amount IS NOT NULL")
    assert all(abs(r.d - 2 * float(r.amount)) < 1e-6 for r in x.limit(20).collect())

    def detrend(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf["amount"] = pdf["amount"].astype(float) - pdf["amount"].astype(float).mean()
        return pdf[["region", "amount"]]

    dt_ = orders.filter("amount IS NOT NULL").groupBy("region").applyInPandas(detrend, "region string, amount double")
    sums = dt_.groupBy("region").agg(F.sum("amount").alias("s")).collect()
    assert all(abs(r.s) < 1e-6 for r in sums)

    def scale(batches):
        for b in batches:
            yield b.assign(q2=b["quantity"].fillna(0) * 2)[["q2"]]

    assert orders.select("quantity").mapInPandas(scale, "q2 long").count() == orders.count()

    @udtf(returnType="tag: string")
    class Tags:
        def eval(self, text: str):
            for t in (text or "").split(","):
                if t:
                    yield (t,)

    assert Tags(F.lit("a,b,,c")).count() == 3
    obs = orders.observe("counts", F.count(F.lit(1)).alias("rows"), F.count_if(F.col("amount") < 0).alias("neg"))
    obs.write.format("noop").mode("overwrite").save()


def test_grouping_sets_pivot_and_statistics(spark, orders):
    r = orders.rollup("region", "quantity").agg(F.grouping_id().alias("g"), F.count(F.lit(1)).alias("n"))
    assert r.filter("g = 3").first().n == orders.count()
    c = orders.cube("region").agg(F.count(F.lit(1)).alias("n"))
    assert c.count() == orders.select("region").distinct().count() + 1
    gs = orders.groupingSets([["region"], []], "region").agg(F.count(F.lit(1)).alias("n"))
    assert gs.count() == c.count()
    p = orders.groupBy("order_date").pivot("quantity", [1, 2]).agg(F.count(F.lit(1)))
    u = p.unpivot(["order_date"], ["1", "2"], "quantity", "n")
    assert u.count() == 2 * p.count()
    assert orders.describe("amount").count() == 5
    stats = orders.agg(F.percentile(F.col("amount").cast("double"), 0.5).alias("med"),
                       F.mode("region", deterministic=True).alias("mode"),
                       F.max_by("order_id", "amount").alias("top"), F.approx_count_distinct("customer_id").alias("a"),
                       F.stddev_samp("amount").alias("sd"), F.count_distinct("customer_id").alias("c")).first()
    assert stats.c > 0 and stats.a > 0
    lst = spark.sql("SELECT listagg(x, ',') WITHIN GROUP (ORDER BY x) AS s FROM VALUES ('b'), ('a'), (NULL) t(x)")
    assert lst.first().s == "a,b"


def test_window_builtins(spark):
    df = spark.createDataFrame([("a", 1, 10), ("a", 2, 10), ("a", 3, 20), ("a", 4, 40), ("b", 1, 5)],
                               "k string, t int, v int")
    w = Window.partitionBy("k").orderBy("v")
    out = df.select("k", "t", F.rank().over(w).alias("r"), F.dense_rank().over(w).alias("dr"),
                    F.ntile(3).over(w).alias("nt"), F.percent_rank().over(w).alias("pr"),
                    F.cume_dist().over(w).alias("cd"), F.lag("v", 1, -1).over(w).alias("lg"),
                    F.nth_value("v", 2).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
                    .alias("second"), F.sum("v").over(w.rangeBetween(-10, 0)).alias("rng"))
    a = {r.t: r for r in out.filter("k = 'a'").collect()}
    assert (a[1].r, a[2].r, a[3].r, a[4].dr) == (1, 1, 3, 3)
    assert [a[i].nt for i in (1, 2, 3, 4)] == [1, 1, 2, 3]
    assert a[2].cd == 0.5 and a[4].pr == 1.0 and a[1].second == 10 and a[3].rng == 40


def test_set_operations(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (None,)], "x int")
    b = spark.createDataFrame([(1,), (3,), (None,)], "x int")
    assert a.union(b).count() == 7
    assert a.union(b).distinct().count() == 4
    assert sorted(r.x for r in a.intersect(b).collect() if r.x is not None) == [1]
    assert [r.x for r in a.subtract(b).collect()] == [2]
    assert sorted(r.x for r in a.exceptAll(b).collect()) == [1, 2]
    c = spark.createDataFrame([(5, "z")], "x int, y string")
    assert a.unionByName(c, allowMissingColumns=True).filter("y = 'z'").count() == 1


def test_scalar_function_behaviour(spark):
    row = spark.sql("""
      SELECT upper(trim('  ab ')) AS s1, length(rtrim('ab  ')) AS l, octet_length('é') AS ol,
             instr('hello', 'l') AS pos, concat_ws('-', 'a', NULL, 'b') AS cw, concat('a', NULL) AS cn,
             split_part('x@y.com', '@', 2) AS dom, regexp_extract('id=42', 'id=(\\\\d+)', 1) AS rx,
             try_cast('12a' AS INT) AS tc, try_divide(1, 0) AS td, 7 div 2 AS idiv,
             collate('ABC', 'UTF8_LCASE') = 'abc' AS ci, get(array(1, 2, 3), 5) AS g,
             try_element_at(map('a', 1), 'b') AS me, date_trunc('month', TIMESTAMP '2026-03-15 10:00:00') AS dtm,
             months_between(DATE '2026-03-31', DATE '2026-02-28') AS mb,
             convert_timezone('UTC', 'America/New_York', TIMESTAMP_NTZ '2026-07-01 12:00:00') AS tz,
             transform(array(1, 2), x -> x * 10) AS tr, aggregate(array(1, 2, 3), 0, (a, x) -> a + x) AS ag,
             get_json_object('{"a": {"b": 3}}', '$.a.b') AS gj, try_variant_get(parse_json('{"a": 1}'), '$.a', 'int')
               AS vg, nullif(0, 0) AS nf, greatest(1, 5, 3) AS gr
    """).first()
    assert (row.s1, row.l, row.ol, row.pos, row.cw, row.cn, row.dom, row.rx) == ("AB", 2, 2, 3, "a-b", None, "y.com",
                                                                                  "42")
    assert (row.tc, row.td, row.idiv, row.ci, row.g, row.me) == (None, None, 3, True, None, None)
    assert row.dtm == dt.datetime(2026, 3, 1) and row.mb == 1.0 and row.tz == dt.datetime(2026, 7, 1, 8)
    assert (row.tr, row.ag, row.gj, row.vg, row.nf, row.gr) == ([10, 20], 6, "3", 1, None, 5)
    d = spark.createDataFrame([(Decimal("2.345"),)], "x decimal(12,3)").select(F.round("x", 2).alias("r")).first()
    assert d.r == Decimal("2.35")


def test_filters_and_columns_reach_the_scan(spark, data_root):
    df = Lake(spark, data_root).order_lines.filter(F.col("_batch_date") == "2026-01-01").select("order_id", "amount")
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(_batch_date), EqualTo(_batch_date,2026-01-01)]" in plan
    assert "ReadSchema: struct<order_id:string,amount:decimal(12,2),_batch_date:string>" in plan


def test_recursive_cte_and_lateral_join(spark):
    r = spark.sql("""
      WITH RECURSIVE t(n) AS (SELECT 1 UNION ALL SELECT n + 1 FROM t WHERE n < 5) SELECT sum(n) AS s FROM t
    """).first().s
    assert r == 15
    lat = spark.sql("""
      SELECT c.k, x.v FROM VALUES ('a'), ('b') AS c(k)
      JOIN LATERAL (SELECT v FROM VALUES ('a', 1), ('a', 2), ('b', 3) AS o(k2, v) WHERE o.k2 = c.k
                    ORDER BY v DESC LIMIT 1) x
    """).collect()
    assert sorted((r.k, r.v) for r in lat) == [("a", 2), ("b", 3)]


def test_join_hints_subqueries_and_paging(spark, orders):
    orders.createOrReplaceTempView("ord")
    small = orders.select("customer_id").distinct()
    assert "SortMergeJoin" in plan_text(orders.join(small.hint("merge"), "customer_id"))
    assert "ShuffledHashJoin" in plan_text(orders.join(small.hint("shuffle_hash"), "customer_id"))
    assert "BroadcastHashJoin" in plan_text(orders.join(F.broadcast(small), "customer_id"))
    above = spark.sql("SELECT count(*) AS n FROM ord WHERE amount > (SELECT avg(amount) FROM ord)").first().n
    assert above == orders.filter(F.col("amount") > orders.agg(F.avg("amount")).first()[0]).count()
    corr = spark.sql("""
      WITH per AS (SELECT customer_id, amount FROM ord WHERE amount IS NOT NULL)
      SELECT count(*) AS n FROM per p
      WHERE amount > (SELECT avg(amount) FROM per q WHERE q.customer_id = p.customer_id)
    """).first().n
    assert corr > 0
    page = orders.orderBy("order_id", "order_line_id").offset(10).limit(5).collect()
    allr = orders.orderBy("order_id", "order_line_id").limit(15).collect()
    assert page == allr[10:]
    assert 0 < orders.sample(fraction=0.5, seed=1).count() < orders.count()


def test_row_udf_pandas_api_and_tables(spark, orders):
    from pyspark.sql.functions import udf

    @udf("string")
    def initial(s):
        return None if s is None else s[:1]

    assert orders.select(initial("customer_id").alias("i")).distinct().count() >= 1
    psdf = orders.select("region", "amount").pandas_api()
    by_region = psdf.groupby("region")["amount"].count().to_frame().to_spark()
    assert by_region.count() >= 1
    base = tempfile.mkdtemp(prefix="strata-ext-")
    orders.write.parquet(base + "/o")
    spark.sql(f"CREATE TABLE ext_orders USING parquet LOCATION '{base}/o'")
    assert spark.table("ext_orders").count() == orders.count()
    spark.sql("DROP TABLE ext_orders")
    assert len(os.listdir(base + "/o")) > 0
    orders.write.mode("overwrite").saveAsTable("managed_orders")
    spark.sql("INSERT INTO managed_orders SELECT * FROM managed_orders LIMIT 1")
    assert spark.table("managed_orders").count() == orders.count() + 1
    spark.sql("TRUNCATE TABLE managed_orders")
    assert spark.table("managed_orders").count() == 0


def test_more_scalar_functions_and_file_queries(spark, orders):
    row = spark.sql("""
      SELECT format_number(1234567.891, 2) AS fn, date_format(DATE '2026-03-05', 'yyyy/MM/dd') AS df,
             year(DATE '2026-03-05') AS y, quarter(DATE '2026-03-05') AS q, dayofyear(DATE '2026-03-05') AS doy,
             weekofyear(DATE '2026-01-01') AS wk, make_date(2026, 2, 28) AS md, date_add(DATE '2026-02-28', 1) AS da,
             add_months(DATE '2026-01-31', 1) AS am, last_day(DATE '2026-02-10') AS ld, ceil(2.1) AS c, floor(-2.1) AS f,
             abs(-3) AS a, sign(-2.5) AS sg, pow(2, 10) AS p, sqrt(16) AS sq, -7 % 3 AS md3,
             named_struct('a', 1, 'b', 'x').b AS sb, size(array(1, 2, 3)) AS sz, array_contains(array(1, 2), 2) AS ac,
             sort_array(array(3, 1, 2)) AS sa, array_distinct(array(1, 1, 2)) AS ad, flatten(array(array(1), array(2)))
               AS fl, zip_with(array(1, 2), array(10, 20), (x, y) -> x + y) AS zw, map_keys(map('k', 1)) AS mk,
             element_at(map('k', 1), 'k') AS me, to_json(named_struct('a', 1)) AS tj,
             from_json('{"a": 2}', 'a INT').a AS fj, schema_of_json('{"a": [1]}') AS sj,
             current_user() IS NOT NULL AS cu, version() IS NOT NULL AS v, length(uuid()) AS ul,
             rand(7) BETWEEN 0 AND 1 AS r
    """).first()
    assert (row.fn, row.df, row.y, row.q, row.doy, row.wk) == ("1,234,567.89", "2026/03/05", 2026, 1, 64, 1)
    assert (row.md, row.da, row.am, row.ld) == (dt.date(2026, 2, 28), dt.date(2026, 3, 1), dt.date(2026, 2, 28),
                                                dt.date(2026, 2, 28))
    assert (row.c, row.f, row.a, row.sg, row.p, row.sq, row.md3) == (3, -3, 3, -1.0, 1024.0, 4.0, -1)
    assert (row.sb, row.sz, row.ac, row.sa, row.ad, row.fl, row.zw) == ("x", 3, True, [1, 2, 3], [1, 2], [1, 2],
                                                                       [11, 22])
    assert (row.mk, row.me, row.tj, row.fj, row.sj) == (["k"], 1, '{"a":1}', 2, "STRUCT<a: ARRAY<BIGINT>>")
    assert row.cu and row.v and row.ul == 36 and row.r
    exploded = spark.sql("SELECT posexplode_outer(array('a', 'b')) AS (pos, v)").collect()
    assert [(r.pos, r.v) for r in exploded] == [(0, "a"), (1, "b")]
    assert spark.sql("SELECT explode_outer(array()) AS v").count() == 1
    base = tempfile.mkdtemp(prefix="strata-modes-") + "/t"
    orders.write.mode("errorifexists").parquet(base)
    orders.write.mode("append").parquet(base)
    orders.write.mode("ignore").parquet(base)
    assert spark.read.parquet(base).count() == 2 * orders.count()
    orders.write.mode("overwrite").parquet(base)
    assert spark.sql(f"SELECT count(*) AS n FROM parquet.`{base}`").first().n == orders.count()
