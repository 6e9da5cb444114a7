import datetime as dt

import random


import pytest
from pyspark.sql import functions as F

from strata.functions.columns import boundaries_crossed, json_scalar, truncate_digits
from strata.operators import aggregates, changes, hierarchy, joins, layout, modelling, windows
from strata.operators.quality import distribution_shifts, invalid_values, missing_references, null_rates, repeated_keys


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, x) for x in r))


# Customers and orders made up for the test, shaped like a worked SQL example: ids 1-4, one order with a NULL
# customer.
def _customers(spark):
    return spark.createDataFrame([(1, "Ann", "Oslo"), (2, "Bo", "Rome"), (3, "Cy", "Oslo"), (4, "Di", None)],
                                 "id int, name string, city string")


def _orders(spark):
    data = [(10, 1, 2000, "Shipped"), (11, 1, 1500, "Shipped"), (12, 2, 3000, "Pending"), (13, 3, 900, "Cancelled"),
            (14, 2, None, "Pending"), (15, None, 700, "Shipped")]
    return spark.createDataFrame(data, "id int, customer_id int, amount int, status string")


def test_join_kinds_follow_sql(spark):
    c, o = _customers(spark), _orders(spark)
    on = c.id == o.customer_id
    assert c.join(o, on, "inner").count() == 5
    assert c.join(o, on, "left").count() == 6
    assert c.join(o, on, "right").count() == 6
    assert c.join(o, on, "full").count() == 7
    assert c.join(o, on, "left_anti").count() == 1
    c.createOrReplaceTempView("c_ex")
    o.createOrReplaceTempView("o_ex")
    assert spark.sql("SELECT * FROM c_ex WHERE id NOT IN (SELECT customer_id FROM o_ex)").count() == 0
    got = rows(joins.unmatched_rows(c.select("id"), o.select(F.col("customer_id").alias("id")), ["id"]))
    assert got == [(4, "left"), (None, "right")]


def test_merge_with_ordered_clauses(spark):
    target = spark.createDataFrame([(1, "Ann", "Oslo"), (2, "Bo", "Rome"), (3, "Cy", "Oslo"), (4, "Di", None)],
                                   "id int, name string, city string")
    source = spark.createDataFrame([(2, "Bo", "Milan"), (5, "Ed", "Pisa")], "id int, name string, city string")
    out = changes.merge_rows(target, source, ["id"], [
        changes.Clause("matched", "update", set={"city": F.col("src.city")}),
        changes.Clause("not_matched", "insert"),
    ])
    assert rows(out) == [(1, "Ann", "Oslo"), (2, "Bo", "Milan"), (3, "Cy", "Oslo"), (4, "Di", None), (5, "Ed", "Pisa")]
    gone = changes.merge_rows(target, source, ["id"], [
        changes.Clause("matched", "delete", condition=F.col("src.city") == "Milan"),
        changes.Clause("not_matched_by_source", "delete", condition=F.col("tgt.city").isNull()),
    ])
    assert rows(gone) == [(1, "Ann", "Oslo"), (3, "Cy", "Oslo")]
    with pytest.raises(changes.MergeError):
        changes.merge_rows(target, source.unionByName(source), ["id"], [changes.Clause("not_matched", "insert")])
    with pytest.raises(changes.MergeError):
        changes.merge_rows(target, source, ["id"], [changes.Clause("matched", "update", set={}),
                                                    changes.Clause("matched", "delete", condition=F.lit(True))])


def test_update_delete_and_soft_delete(spark):
    o = _orders(spark)
    upd = changes.update_rows(o, (F.col("status") == "Pending") & (F.col("amount") > 1000),
                              {"status": F.lit("Review")})
    assert upd.filter("status = 'Review'").count() == 1
    assert upd.count() == o.count()
    kept, removed = changes.delete_rows(o, F.col("amount") < 1000)
    assert kept.count() + removed.count() == o.count() and removed.count() == 2
    soft = changes.soft_delete(o, F.col("status") == "Cancelled", F.lit(dt.datetime(2026, 1, 1)))
    assert soft.filter("is_deleted").count() == 1
    src = spark.createDataFrame([(1, "Gold")], "customer_id int, tier string")
    target = o.withColumn("tier", F.lit(None).cast("string"))
    out = changes.update_from(target, src, ["customer_id"], {"tier": F.col("src.tier")})
    assert out.filter("tier = 'Gold'").count() == 2
    with pytest.raises(changes.MergeError):
        changes.update_from(target, src.unionByName(src), ["customer_id"], {"tier": F.col("src.tier")})


def test_schema_evolution(spark):
    old = spark.createDataFrame([(1, "a")], "id int, name string")
    new = spark.createDataFrame([(2, "b", 3.0)], "id bigint, name string, score double")
    with pytest.raises(TypeError):
        changes.evolve_schema(old, new)
    out = changes.evolve_schema(old, new, allow_widening=True)
    assert dict(out.dtypes)["id"] == "bigint"
    assert rows(out) == [(1, "a", None), (2, "b", 3.0)]


def test_asof_join_takes_latest_at_or_before(spark):
    trades = spark.createDataFrame([("A", 5, 1), ("A", 10, 2), ("A", 2, 3), ("B", 7, 4), (None, 7, 5)],
                                   "k string, t int, trade int")
    quotes = spark.createDataFrame([("A", 1, 100), ("A", 5, 101), ("A", 9, 102), ("B", 8, 200)],
                                   "k string, qt int, price int")
    got = rows(joins.asof_join(trades, quotes, "k", "t", "qt").select("trade", "price"))
    assert got == [(1, 101), (2, 102), (3, 100), (4, None), (5, None)]


def test_range_and_overlap_joins_equal_brute_force(spark):
    rnd = random.Random(3)
    pts = [(i, rnd.uniform(0, 100)) for i in range(80)]
    ivs = [(j, lo, lo + rnd.uniform(0, 30)) for j, lo in ((j, rnd.uniform(0, 90)) for j in range(40))]
    p = spark.createDataFrame(pts, "pid int, x double")
    iv = spark.createDataFrame(ivs, "iid int, lo double, hi double")
    got = rows(joins.range_join(p, iv, "x", "lo", "hi", 7.5).select("pid", "iid"))
    want = sorted((a, b) for a, x in pts for b, lo, hi in ivs if lo <= x <= hi)
    assert got == want
    other = iv.select(F.col("iid").alias("oid"), F.col("lo").alias("olo"), F.col("hi").alias("ohi"))
    got2 = rows(joins.overlap_join(iv, other, ("lo", "hi"), ("olo", "ohi"), 5.0).select("iid", "oid"))
    want2 = sorted((a, b) for a, l1, h1 in ivs for b, l2, h2 in ivs if l1 <= h2 and l2 <= h1)
    assert got2 == want2


def test_join_at_grain_and_fuzzy_match(spark):
    c, o = _customers(spark), _orders(spark)
    g = joins.join_at_grain(c, o.withColumnRenamed("id", "oid").withColumnRenamed("customer_id", "id"), ["id"],
                            [F.sum("amount").alias("total")])
    assert g.count() == 4 and rows(g.select("id", "total"))[0] == (1, 3500)
    names = spark.createDataFrame([("Oslo",), ("olso",), ("Rmoe",), ("Zurich",)], "city string")
    ref = spark.createDataFrame([("Oslo",), ("Rome",)], "name string")
    m = {r.city: r.match for r in joins.fuzzy_match(names, ref, "city", "name", 2).collect()}
    assert m == {"Oslo": "Oslo", "olso": "Oslo", "Rmoe": "Rome", "Zurich": None}


def test_window_helpers(spark):
    df = spark.createDataFrame([("a", 1, 5), ("a", 2, 5), ("a", 3, 7), ("a", 4, 7), ("a", 5, 7), ("b", 1, None),
                                ("b", 2, None), ("b", 3, 1)], "k string, pos int, v int")
    runs = rows(windows.value_runs(df, "k", [F.col("pos")], "v", 2).select("k", "v", "length"))
    assert runs == [("a", 5, 2), ("a", 7, 3), ("b", None, 2)]
    scores = spark.createDataFrame([(n, s) for n, s in [("x", 9), ("y", 8), ("z", 8), ("w", 7), ("q", None)]],
                                   "n string, s int")
    assert sorted(r.n for r in windows.top_k_with_ties(scores, "s", 2).collect()) == ["x", "y", "z"]
    assert [r.s for r in windows.nth_highest(scores, "s", 2).collect()] == [8]
    top = windows.top_n_per_group(df, ["k"], [F.col("pos").desc()], 1)
    assert rows(top.select("k", "pos")) == [("a", 5), ("b", 3)]
    t0 = dt.datetime(2026, 1, 1)
    ev = spark.createDataFrame([("u", t0 + dt.timedelta(minutes=m)) for m in [0, 10, 30, 31, 61, 120]],
                               "u string, t timestamp")
    s = [r.session_id for r in windows.sessionize(ev, "u", "t", 1800).orderBy("t").collect()]
    assert s == [1, 1, 1, 1, 1, 2]
    gaps = [r.gap_seconds for r in windows.event_gaps(ev, "u", "t").orderBy("t").collect()]
    assert gaps == [None, 600.0, 1200.0, 60.0, 1800.0, 3540.0]
    share = {r.n: r.share for r in windows.share_of_total(scores.fillna(0), "s").collect()}
    assert abs(sum(share.values()) - 1.0) < 1e-9
    m = spark.createDataFrame([("E", dt.date(2026, 1, 1), 10), ("E", dt.date(2026, 2, 1), 15),
                               ("E", dt.date(2026, 4, 1), 30), (None, dt.date(2026, 2, 1), 5),
                               (None, dt.date(2026, 3, 1), 0)], "r string, m date, v int")
    pc = {(r.r, r.m): (r.previous, r.change_pct) for r in windows.period_change(m, "v", ["r"], "m").collect()}
    assert pc[("E", dt.date(2026, 2, 1))] == (10, 50.0)
    assert pc[("E", dt.date(2026, 4, 1))] == (None, None)
    assert pc[(None, dt.date(2026, 3, 1))] == (5, -100.0)


def test_global_row_number_equals_sorted_positions(spark):
    rnd = random.Random(5)
    data = [(i, rnd.choice([None, 1, 2, 2, 3, 5, 8])) for i in range(500)]
    df = spark.createDataFrame(data, "id int, v int")
    ranked = windows.global_row_number(df, [F.col("v").desc_nulls_last(), F.col("id")], partitions=7)
    got = [r.id for r in ranked.orderBy("position").collect()]
    want = [i for i, _ in sorted(data, key=lambda x: (x[1] is None, -(x[1] or 0), x[0]))]
    assert got == want
    assert [r.position for r in ranked.orderBy("position").collect()] == list(range(1, 501))
    n = 23
    pos = spark.range(1, n + 1).select(windows.equal_buckets(F.col("id"), F.lit(n), 10).alias("b"))
    assert [r.b for r in pos.collect()] == [1, 1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 5, 5, 6, 6, 7, 7, 8, 8, 9, 9, 10, 10]


def test_salted_distinct_and_reaggregation(spark):
    data = [("hot", i % 50) for i in range(1000)] + [("cold", 1), ("cold", 1), ("cold", None)]
    df = spark.createDataFrame(data, "k string, v int")
    got = {r.k: r.distinct_count for r in aggregates.distinct_count_salted(df, ["k"], "v", 8).collect()}
    assert got == {"hot": 50, "cold": 1}
    summary = spark.createDataFrame([("E", "2026-01", 10.0, 2), ("E", "2026-02", 30.0, 1), ("W", "2026-01", 4.0, 4)],
                                    "r string, m string, total double, n long")
    out = {r.r: r.avg for r in aggregates.reaggregate(summary, ["r"], ["total"], ["n"], {"avg": ("total", "n")})
           .collect()}
    assert out == {"E": 40.0 / 3, "W": 1.0}
    text = spark.createDataFrame([("a b  a",), ("B c",), ("",)], "t string")
    assert rows(aggregates.word_count(text, "t")) == [("a", 2), ("b", 2), ("c", 1)]


def test_modelling_helpers(spark):
    spine = modelling.date_spine(spark, dt.date(2025, 12, 30), dt.date(2026, 1, 2), fiscal_start_month=7)
    r = {x.date: x for x in spine.collect()}
    assert len(r) == 4 and r[dt.date(2026, 1, 1)].fiscal_year == 2026 and r[dt.date(2026, 1, 1)].fiscal_quarter == 3
    dim = spark.createDataFrame([("a", 1), ("b", 2)], "k string, id bigint")
    new = spark.createDataFrame([("c",), ("a",), ("d",), ("c",)], "k string")
    assert rows(modelling.assign_sequence(dim, new, "k", "id")) == [("c", 3), ("d", 4)]
    ev = spark.createDataFrame([("o1", "placed", 1), ("o1", "shipped", 5), ("o1", "shipped", 4), ("o2", "placed", 2)],
                               "o string, step string, t int")
    acc = rows(modelling.accumulating_snapshot(ev, ["o"], "step", "t", ["placed", "shipped", "delivered"]))
    assert acc == [("o1", 1, 4, None), ("o2", 2, None, None)]
    flags = spark.createDataFrame([(True, "x"), (True, "x"), (False, None)], "a boolean, b string")
    assert modelling.junk_dimension(flags, ["a", "b"]).count() == 2
    bad = spark.createDataFrame([("z1", "Oslo"), ("z1", "Rome"), ("z2", "Pisa")], "zip string, city string")
    with pytest.raises(ValueError):
        modelling.normalize(bad, ["zip"], ["city"])
    rest, lookup = modelling.normalize(bad.filter("zip = 'z2'"), ["zip"], ["city"])
    assert rest.columns == ["zip"] and lookup.count() == 1
    o = _orders(spark)
    both = modelling.drill_across({"amount": (o, F.sum("amount")), "orders": (o.filter("amount > 1000"),
                                                                               F.count(F.lit(1)))}, ["status"])
    got = {r.status: (r.amount, r.orders) for r in both.collect()}
    assert got == {"Shipped": (4200, 2), "Pending": (3000, 1), "Cancelled": (900, None)}
    share = modelling.measure_override(o, ["status", "customer_id"], {"shipped": F.col("status") == "Shipped"},
                                       {"amt": F.sum("amount")}, "shipped", ["status"])
    assert {r.customer_id: r.amt_all for r in share.collect()} == {1: 3500, None: 700}


def test_quality_helpers(spark):
    o = _orders(spark)
    nr = {r.column_name: r.nulls for r in null_rates(o, ["customer_id", "amount", "status"]).collect()}
    assert nr == {"customer_id": 1, "amount": 1, "status": 0}
    assert repeated_keys(o, ["customer_id"]).count() == 2
    assert invalid_values(o, "status", allowed=["Shipped", "Pending"]).count() == 1
    assert missing_references(o, _customers(spark), ["id"]).count() == 6
    assert missing_references(o.withColumnRenamed("customer_id", "cid"), _customers(spark).withColumnRenamed(
        "id", "cid"), ["cid"]).count() == 0
    prof = spark.createDataFrame([(f"2026-01-0{i}", v) for i, v in enumerate([10, 11, 9, 10, 40, 10], 1)],
                                 "b string, rows long")
    flagged = [r.b for r in distribution_shifts(prof, "b", ["rows"], lookback=3).filter("shifted").collect()]
    assert flagged == ["2026-01-05"]


def test_hierarchy_depths_with_cycle(spark):
    nodes = spark.createDataFrame([(1, None), (2, 1), (3, 1), (4, 2), (5, 4), (6, 7), (7, 6), (8, 99)],
                                  "id int, parent int")
    got = rows(hierarchy.walk_hierarchy(nodes, "id", "parent"))
    assert got == [(1, 1, 1), (2, 1, 2), (3, 1, 2), (4, 1, 3), (5, 1, 4), (8, 8, 1)]


def test_layout_keeps_rows(spark):
    df = spark.createDataFrame([(i, (i * 7) % 13, float(i % 5)) for i in range(300)], "id int, a int, b double")
    out = layout.cluster_layout(df, ["a", "b"], 4, bits=4)
    assert rows(out) == rows(df)


def test_scalar_helpers(spark):
    d = spark.createDataFrame([(dt.datetime(2025, 12, 31, 23), dt.datetime(2026, 1, 1, 1), -2.789, 2.789,
                                '{"a": {"b": 1}, "c": 5, "d": "x"}')],
                              "s timestamp, e timestamp, n double, p double, j string")
    r = d.select(boundaries_crossed("year", "s", "e").alias("y"), boundaries_crossed("day", "s", "e").alias("dd"),
                 boundaries_crossed("hour", "s", "e").alias("h"), truncate_digits("n", 2).alias("tn"),
                 truncate_digits("p", 2).alias("tp"), json_scalar("j", "$.a").alias("ja"),
                 json_scalar("j", "$.c").alias("jc"), json_scalar("j", "$.d").alias("jd")).first()
    assert (r.y, r.dd, r.h) == (1, 1, 2)
    assert float(r.tn) == -2.78 and float(r.tp) == 2.78
    assert (r.ja, r.jc, r.jd) == (None, "5", "x")



def test_deep_hierarchy_fails_loudly(spark):
    chain = spark.createDataFrame([(i, i - 1 if i > 1 else None) for i in range(1, 8)], "id int, parent int")
    assert hierarchy.walk_hierarchy(chain, "id", "parent", max_depth=7).count() == 7
    with pytest.raises(RuntimeError):
        hierarchy.walk_hierarchy(chain, "id", "parent", max_depth=4)


def test_standardize_and_cast_or_quarantine(spark):
    # made-up raw rows for the test: placeholders, padding, mixed case and an unparseable number
    raw = spark.createDataFrame([(" east ", "N/A", "12"), ("West", "7", "x1"), (None, "", None)],
                                "Region string, qty string, price string")
    std = standardize_rows(raw)
    assert rows(std) == [("EAST", None, "12"), ("WEST", "7", "x1"), (None, None, None)]
    from strata.operators.quality import cast_or_quarantine
    good, bad = cast_or_quarantine(std, {"qty": "int", "price": "decimal(12,2)"})
    assert rows(good.select("region", "qty")) == [("EAST", None), (None, None)]
    assert [r._failed_rules for r in bad.collect()] == [["price"]]


def standardize_rows(raw):
    from strata.operators.quality import standardize
    return standardize(raw, sentinels={"qty": ["N/A", ""]}, upper=["Region"], rename={"Region": "region"})


def test_contract_report(spark):
    from strata.operators.quality import DataContract, Expectation, check_contract
    df = spark.createDataFrame([(1, None, dt.datetime(2026, 1, 1, 10), "x"), (2, 5, dt.datetime(2026, 1, 1, 11), "y")],
                               "id bigint, qty int, loaded timestamp, extra string")
    c = DataContract(columns={"id": "int", "qty": "int", "loaded": "timestamp", "name": "string"},
                     required=("id", "qty"), rules=(Expectation("qty_positive", "warn", F.col("qty") > 0),),
                     loaded_at="loaded", max_age_hours=24)
    rep = {r.check: r.passed for r in check_contract(df, c, as_of=dt.datetime(2026, 1, 2, 0)).collect()}
    assert rep["column id"] is True and rep["column name"] is False and rep["column extra"] is True
    assert rep["not null qty"] is False and rep["not null id"] is True
    assert rep["qty_positive"] is False and rep["freshness"] is True


def test_groups_frame_spans_peer_groups(spark):
    df = spark.createDataFrame([("a", 1, 1), ("a", 1, 2), ("a", 2, 3), ("a", 3, 4), ("a", 5, 5)],
                               "k string, o int, v int")
    got = {(r.o, r.v): r.s for r in windows.groups_frame(df, ["k"], "o", 1, 0, "v", "s").collect()}
    assert got[(1, 1)] == 3 and got[(2, 3)] == 6 and got[(3, 4)] == 7 and got[(5, 5)] == 9


def test_lineage_reach_both_ways(spark):
    from strata.plans.graph import lineage_reach
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 4), (5, 4)], "src long, dst long")
    seeds = spark.createDataFrame([(1,)], "vertex_id long")
    down = rows(lineage_reach(edges, seeds))
    assert down == [(2, 1), (3, 2), (4, 3)]
    up = rows(lineage_reach(edges, spark.createDataFrame([(4,)], "vertex_id long"), "upstream"))
    assert up == [(1, 3), (2, 2), (3, 1), (5, 1)]


def test_tracked_columns_open_versions(spark):
    from strata.plans.star import customer_versions
    t = dt.datetime(2026, 1, 1)
    # made-up customer deliveries for the test
    feed = spark.createDataFrame([("C1", "Ann", "Oslo", "east", "a@example.com", t, "2026-01-01"),
                                  ("C1", "Ann", "Oslo", "east", "b@example.com", t + dt.timedelta(days=1),
                                   "2026-01-02")],
                                 "customer_id string, name string, city string, region string, email string, "
                                 "_ingest_ts timestamp, _batch_date string")
    assert customer_versions(feed).count() == 1
    assert customer_versions(feed, tracked=("city", "email")).count() == 2


def test_flatten_and_nest(spark):
    from strata.operators.nested import flatten_structs, nest_children
    # made-up nested orders for the test
    docs = spark.createDataFrame([(1, (7, ("Oslo", "NO")), ["a"]), (2, None, [])],
                                 "id int, customer struct<id:int, addr:struct<city:string, country:string>>, "
                                 "tags array<string>")
    flat = flatten_structs(docs, max_depth=3)
    assert flat.columns == ["id", "customer_id", "customer_addr_city", "customer_addr_country", "tags"]
    assert rows(flat.select("id", "customer_addr_city")) == [(1, "Oslo"), (2, None)]
    assert flatten_structs(docs, max_depth=1).columns == ["id", "customer_id", "customer_addr", "tags"]
    parents = spark.createDataFrame([(1,), (2,)], "order_id int")
    lines = spark.createDataFrame([(1, 2, "b"), (1, 1, "a")], "order_id int, line int, sku string")
    nested = {r.order_id: [tuple(x) for x in r.children] for r in
              nest_children(parents, lines, "order_id", ["line", "sku"], ["line"]).collect()}
    assert nested == {1: [(1, "a"), (2, "b")], 2: []}


def test_reconcile_totals(spark):
    from strata.operators.quality import reconcile_totals
    a = spark.createDataFrame([("E", 1, 10.0), ("E", 2, 5.0), ("W", 3, 1.0)], "r string, id int, v double")
    b = spark.createDataFrame([("E", 1, 10.0), ("E", 2, 5.0), ("N", 4, 2.0)], "r string, id int, v double")
    got = {r.r: r.agrees for r in reconcile_totals(a, b, ["r"], ["v"]).collect()}
    assert got == {"E": True, "W": False, "N": False}
    whole = reconcile_totals(a, a, [], ["v"]).first()
    assert whole.agrees and whole.source_rows == 3


def test_path_pattern(spark):
    from strata.plans.graph import path_pattern
    v = spark.createDataFrame([(1, "Person"), (2, "Person"), (3, "Person"), (9, "Product")],
                              "vertex_id long, label string")
    e = spark.createDataFrame([(1, 2, "FRIEND"), (2, 3, "FRIEND"), (2, 1, "FRIEND"), (3, 9, "BOUGHT"),
                               (1, 9, "BOUGHT"), (1, 2, "FRIEND")], "src long, dst long, edge_type string")
    got = rows(path_pattern(v, e, [("FRIEND", "Person"), ("FRIEND", "Person"), ("BOUGHT", "Product")]))
    assert got == [(1, 2, 3, 9)]
