"""The merged store calendar and its jobs on small ledgers made up for the tests."""

from datetime import date, datetime

import numpy as np
import pytest

from statframe.operators.frequency import with_value_count
from statframe.operators.regression import linear_model
from statframe.plans import store_calendar as jobs
from statframe.sources import read_delimited
from statframe.sources.ledger import LEDGER_COLUMNS

LEDGER = [
    tuple(LEDGER_COLUMNS),
    ("1", "9", "2024-01-01", "100", "10", "1", "1", "p", "0"),
    (" 1", "1", "01.01.2024 ", "100.0", None, "1", "1.0", "P", "x"),
    ("1", "2", "2024-01-02", "50", "5", "1", "0", "0", "0"),
    ("1", "2", "2024-01-02", "51", "5", "1", "0", "0", "0"),
    ("2", "3", "2024-02-30", "70", "7", "1", "0", "0", "0"),
    ("n/a", "3", "2024-01-03", "70", "7", "1", "0", "0", "0"),
    ("2", "3", "2024-01-03", "", "\t", "1", None, "Q", "1"),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("calendar"))
    spark.createDataFrame(LEDGER, ", ".join(f"{c} string" for c in LEDGER_COLUMNS)).write.parquet(f"{out}/store_days.parquet")
    at = datetime(2024, 1, 1, 12)
    receipts = [(1, 1, at, 10.0, 20.0), (1, 1, at, 10.0, 20.0), (2, 1, at, 30.0, 20.0), (3, 1, at, float("nan"), 5.0),
                (4, 2, datetime(2024, 1, 3, 23, 59), 8.0, None), (5, None, at, None, 1.0), (6, None, at, 2.0, 4.0)]
    spark.createDataFrame(receipts, "id long, store long, ts timestamp, values double, gross_values double").write.parquet(
        f"{out}/receipts.parquet")
    return out


def test_clean_ledger_and_quarantine(spark, data_dir, tmp_path):
    got = jobs.store_ledger_clean(spark, data_dir, f"{tmp_path}/set_aside").orderBy("Store").collect()
    assert [tuple(r) for r in got] == [
        (1, date(2024, 1, 1), 1, 100.0, 10, 1, 1, "P", 0), (2, date(2024, 1, 3), 3, None, None, 1, None, None, 1)]
    aside = {tuple(r) for r in spark.read.parquet(f"{tmp_path}/set_aside").collect()}
    assert aside == {(*r, "disputed") for r in LEDGER[3:5]} | {(*r, "invalid") for r in LEDGER[5:7]}


def test_quality_of_ledger_text(spark, data_dir):
    got = {r.column: tuple(r)[1:6] for r in jobs.ledger_quality(spark.read.parquet(f"{data_dir}/store_days.parquet")).collect()}
    assert got == {
        "Store": (1, 7, 0, 1, 1), "DayOfWeek": (1, 7, 0, 0, 1), "Date": (1, 7, 0, 1, 2), "Sales": (1, 7, 1, 0, 0),
        "Customer": (1, 7, 2, 0, 0), "Open": (1, 7, 0, 0, 0), "Promo": (1, 7, 1, 0, 0), "StateHoliday": (1, 7, 0, 0, 1),
        "SchoolHoliday": (1, 7, 0, 0, 1)}


def test_attribute_distribution(spark, data_dir):
    got = {(r.attribute, r.value): (r.days, r.pmf, r.mean_sales) for r in jobs.store_attribute_distribution(spark, data_dir).collect()}
    assert got == {
        ("DayOfWeek", "1"): (1, 0.5, 100.0), ("DayOfWeek", "3"): (1, 0.5, None), ("Open", "1"): (2, 1.0, 100.0),
        ("Promo", "1"): (1, 0.5, 100.0), ("Promo", None): (1, 0.5, None), ("StateHoliday", "P"): (1, 0.5, 100.0),
        ("StateHoliday", None): (1, 0.5, None), ("SchoolHoliday", "0"): (1, 0.5, 100.0), ("SchoolHoliday", "1"): (1, 0.5, None)}


def test_receipts_of_promotion_days(spark, data_dir):
    got = {r.Promo: tuple(r)[1:] for r in jobs.promo_receipt_comparison(spark, data_dir).collect()}
    assert got == {1: (3, 1, 3.0, 2, 20.0, 10.0, 0.0), None: (3, 2, 1.5, 2, 5.0, 2.0, 0.5)}


def test_linear_model_matches_least_squares(spark):
    rng = np.random.default_rng(5)
    x, level = rng.normal(1000, 3, 60), rng.integers(2, 5, 60)
    y = 4 * x + 3 * (level == 3) + rng.normal(0, 9, 60)
    rows = [(float(a), float(b), *[float(k == d) for d in (1, 2, 3, 4)]) for a, b, k in zip(y, x, level)]
    schema = "y double, x double, l1 double, l2 double, l3 double, l4 double"
    df = spark.createDataFrame(rows, schema)
    got = linear_model(df, "y", ["x"], ["l1", "l2", "l3", "l4"]).collect()
    design = np.column_stack([np.ones(60), x, level == 3, level == 4])
    b = np.linalg.lstsq(design, y, rcond=None)[0]
    left = ((y - design @ b) ** 2).sum()
    errors = np.sqrt(left / 56 * np.diag(np.linalg.inv(design.T @ design)))
    assert [r.term for r in got] == ["intercept", "x", "l3", "l4"]
    assert np.allclose([r.coefficient for r in got], b, rtol=1e-6) and np.allclose([r.std_error for r in got], errors, rtol=1e-6)
    assert [r.significant for r in got] == [bool(abs(t) > 2.0032) for t in b / errors]
    assert got[0].r2 == pytest.approx(1 - left / ((y - y.mean()) ** 2).sum())

    twice = df.withColumn("z", df.x * 2)
    assert {tuple(r)[1:] for r in linear_model(twice, "y", ["x", "z"]).collect()} == {(None, None, None, None, 60, None)}
    assert linear_model(df.limit(0), "y", ["x"]).collect() == []


def test_reader_keeps_header_lines_and_splits_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,b\n1,x\na,b\n2,\n")
    path = str(tmp_path / "a.csv")
    assert read_delimited(spark, path, ["a", "b"], line_breaks=False).collect() == [("1", "x"), ("2", None)]
    assert read_delimited(spark, path, ["a", "b"], drop_repeated_header=False).count() == 3


def test_value_count_can_keep_nulls(spark):
    df = spark.createDataFrame([(1,), (None,), (None,)], "v int")
    assert sorted(map(tuple, with_value_count(df, "v", "n", keep_nulls=True).collect()), key=str) == [(1, 1), (None, 2), (None, 2)]
    assert with_value_count(df, "v", "n").count() == 1


def test_ledger_and_tills_side_by_side(spark, data_dir):
    got = {(r.store, r.date): tuple(r)[2:] for r in jobs.store_till_reconciliation(spark, data_dir).collect()}
    assert got == {
        (1, date(2024, 1, 1)): (1, 100.0, 10, 3, 40.0, 0.4, None),
        (2, date(2024, 1, 3)): (1, None, None, 1, 8.0, None, None)}


def test_contradictions_between_ledger_and_tills(spark, tmp_path):
    def line(store, is_open, customers, sales="0"):
        return store, "1", "2024-01-01", sales, customers, is_open, "0", "0", "0"

    ledger = [line("1", "0", "0"), line("2", "1", "5", "50"), line("3", "1", "1", "20"), line("4", "0", "0")]
    spark.createDataFrame(ledger, ", ".join(f"{c} string" for c in LEDGER_COLUMNS)).write.parquet(f"{tmp_path}/store_days.parquet")
    at = datetime(2024, 1, 1, 12)
    paid = [(1, 1, at, 3.0, 3.0), (2, 3, at, 4.0, 4.0), (3, 3, at, None, 4.0), (4, 9, at, 1.0, 1.0), (4, 9, at, 1.0, 1.0)]
    spark.createDataFrame(paid, "id long, store long, ts timestamp, values double, gross_values double").write.parquet(
        f"{tmp_path}/receipts.parquet")
    got = {r.store: (r.receipts, r.till_total, r.till_share, r.finding)
           for r in jobs.store_till_reconciliation(spark, str(tmp_path)).collect()}
    assert got == {
        1: (1, 3.0, None, "closed with receipts"), 2: (0, 0.0, 0.0, "open without receipts"),
        3: (2, 4.0, 0.2, "more receipts than customers"), 4: (0, 0.0, None, None), 9: (1, 1.0, None, "no ledger row")}
