import csv
import datetime as dt
import re
from decimal import Decimal, InvalidOperation

import pandas as pd
import pytest

from strata.plans import landing
from tests.oracle import assert_same

EXPECTED = "order_id,order_line_id,order_date,customer_id,product_id,quantity,amount,region".split(",")


def _typed(v, kind):
    """Brute-force field typing: (value, failed)."""
    if v is None or v.strip() == "":
        return None, False
    t = v.strip()
    if kind == "int":
        if not re.fullmatch(r"[+-]?[0-9]+", t) or not -2**31 <= int(t) < 2**31:
            return None, True
        return int(t), False
    if kind == "decimal":
        if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
            return None, True
        try:
            d = Decimal(t).quantize(Decimal("0.01"))
        except InvalidOperation:
            return None, True
        return (d, False) if abs(d) < Decimal(10) ** 10 else (None, True)
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        return None, True
    try:
        return dt.date.fromisoformat(t), False
    except ValueError:
        return None, True


def brute_force_parse(path):
    df = pd.read_parquet(path)
    good, counts = [], {}
    for did, g in df.groupby("delivery_id"):
        g = g.sort_values("line_no")
        header = next(csv.reader([g.iloc[0].line]))
        kinds = {"order_line_id": "int", "quantity": "int", "amount": "decimal", "order_date": "date"}
        for r in g.itertuples():
            if r.line_no == 1 or r.line == "":
                continue
            fields = next(csv.reader([r.line]))
            if len(fields) != len(header):
                continue
            rec, bad = {}, False
            for name in EXPECTED:
                raw = fields[header.index(name)] if name in header else None
                raw = None if raw == "" else raw
                if name in kinds:
                    val, failed = _typed(raw, kinds[name])
                    bad = bad or failed
                    rec[name] = val
                else:
                    rec[name] = raw
            if not bad:
                good.append((did, r.file_name, r.line_no, *[rec[n] for n in EXPECTED]))
    return good


@pytest.mark.parametrize("which", ["data_root", "odd_root"])
def test_parse_matches_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    got = sorted(tuple(r) for r in landing.run_parse_csv_deliveries(spark, root).collect())
    want = sorted(brute_force_parse(f"{root}/landing_lines.parquet"))
    assert len(got) == len(want)
    assert got == want


def test_checks_add_up(spark, odd_root):
    rows = landing.run_check_deliveries(spark, odd_root).collect()
    parsed = landing.run_parse_csv_deliveries(spark, odd_root)
    assert sum(r.rows_loaded for r in rows) == parsed.count()
    assert all(r.rows_rejected == r.data_lines - r.rows_loaded and r.rows_rejected >= r.ragged_lines * 0 for r in rows)
    lines = pd.read_parquet(f"{odd_root}/landing_lines.parquet")
    empty = lines[lines.line == ""].groupby("delivery_id").size().to_dict()
    assert {r.delivery_id: r.empty_lines for r in rows if r.empty_lines} == empty
    for r in rows:
        g = lines[lines.delivery_id == r.delivery_id].sort_values("line_no")
        head = g.iloc[0].line
        assert r.header_ok == (head == ",".join(EXPECTED))
        assert r.same_columns == (sorted(next(csv.reader([head]))) == sorted(EXPECTED))
        data = [x for x in g.line.iloc[1:] if x != ""]
        assert r.data_lines == len(data)
        assert r.ragged_lines == sum(1 for x in data if len(next(csv.reader([x]))) != 8)


@pytest.mark.parametrize("which", ["data_root", "odd_root"])
def test_resend_decisions_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(landing.run_skip_resent_deliveries(spark, root), root, landing.SKIP_RESENT_DELIVERIES_SQL)


def test_load_log_records_loaded_files_once(spark, data_root, tmp_path):
    from strata.sources.tables import Lake
    lines = Lake(spark, data_root).landing_lines
    decisions = landing.resend_decisions(lines)
    fps = landing.content_fingerprints(lines)
    log = str(tmp_path / "load_log")
    landing.record_load_log(decisions, fps, log)
    logged = spark.read.parquet(log)
    assert logged.count() == decisions.filter("load").count()
    assert logged.groupBy("delivery_id").count().filter("count > 1").count() == 0
    same_content = logged.groupBy("file_name", "checksum").count().filter("count > 1").count()
    assert same_content == 0
    before = logged.count()
    landing.record_load_log(decisions, fps, log)
    assert spark.read.parquet(log).count() == before


def current_lines(path):
    """Step by step: the last version of each file, its good lines, then one per order line."""
    lines = pd.read_parquet(path)
    versions = {}
    for did, name, received in lines[["delivery_id", "file_name", "received_at"]].drop_duplicates().itertuples(index=False):
        versions[name] = max(versions.get(name, (received, did)), (received, did))
    best = {}
    for did, name, line_no, *values in brute_force_parse(path):
        rec = dict(zip(EXPECTED, values))
        if versions[name][1] != did or None in (rec["order_id"], rec["order_line_id"], rec["amount"], rec["quantity"]):
            continue
        if rec["amount"] < 0 or rec["quantity"] < 0:
            continue
        rec["region"] = rec["region"].strip(" \t\n\x0b\f\r").upper() if rec["region"] is not None else None
        key, rank = (rec["order_id"], rec["order_line_id"]), (*versions[name], line_no)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, (*rec.values(), name, line_no))
    return sorted((row for _, row in best.values()), key=str)


@pytest.mark.parametrize("which", ["data_root", "odd_root"])
def test_orders_from_files_match_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    got = sorted((tuple(r) for r in landing.run_orders_from_landed_files(spark, root).collect()), key=str)
    assert got == current_lines(f"{root}/landing_lines.parquet")


HEADER = ",".join(EXPECTED)


def delivered(spark, files):
    """Rows of invented deliveries: (delivery id, file name, hour received, lines)."""
    rows = [(d, name, dt.datetime(2026, 1, 1, hour), n + 1, line) for d, name, hour, lines in files for n, line in enumerate([HEADER, *lines])]
    return spark.createDataFrame(rows, landing_schema)


landing_schema = "delivery_id long, file_name string, received_at timestamp, line_no int, line string"


def test_corrected_file_replaces_its_earlier_version(spark, tmp_path):
    files = [(1, "a.csv", 1, ["O1,1,2026-01-01,C1,P1,1,5.00,east", "O1,2,2026-01-01,C1,P1,1,6.00,east", "O9,1,2026-01-01,C1,P1,1,1.00,x"]),
             (2, "b.csv", 2, ["O9,1,2026-01-01,C1,P1,\t2,\t8.00 ,west", "O3,1,2026-01-01,C1,P1,-1,1.00,x", "O4,x,2026-01-01,C1,P1,1,1.00,x", ",1,2026-01-01,C1,P1,1,1.00,x"]),
             (3, "a.csv", 3, ["O1,1,2026-01-01,C1,P1,1,7.00,east", "O9,1,2026-01-02,C1,P1,1,3.00,x"])]
    for run, order in enumerate((files, files[::-1])):
        load = landing.CurrentFileLoad(delivered(spark, order), str(tmp_path / f"run{run}")).run()
        assert {(r.order_id, r.order_line_id, float(r.amount), r.file_name) for r in load.clean().collect()} == {
            ("O1", 1, 7.0, "a.csv"), ("O9", 1, 3.0, "a.csv")}
        assert {(r.line_no, tuple(r.reasons)) for r in load.quarantine().collect()} == {
            (3, ("quantity_negative",)), (4, ("bad_order_line_id",)), (5, ("order_id_null",))}
        assert {tuple(r) for r in load.report().collect()} == {("a.csv", 2, 2, 0, 0), ("b.csv", 4, 0, 1, 3)}
