"""Jobs on small tables made up for the tests, against results worked out by hand."""

from datetime import date, datetime

import pytest

from statframe.plans import income, ledger, quotes, receipts
from statframe.sources.ledger import LEDGER_COLUMNS


def _table(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_aligned_pair_of_prices(spark, tmp_path):
    d = [date(2024, 1, k) for k in range(1, 5)]
    rows = [("A", d[k], float(k + 1)) for k in range(4)] + [("B", d[0], 2.0), ("B", d[1], 4.0), ("B", d[2], 7.0), ("A", d[0], 1.0)]
    _table(spark, tmp_path, "quotes", rows, "Ticker string, Date date, AdjClose double")
    aligned = quotes.stock_series_align(spark, str(tmp_path), ticker_a="A", ticker_b="B").orderBy("Date").collect()
    assert [tuple(r) for r in aligned] == [(d[0], 1.0, 2.0), (d[1], 2.0, 4.0), (d[2], 3.0, 7.0), (d[3], 4.0, None)]
    [pair] = quotes.stock_pair_covariance_zero_filled(spark, str(tmp_path), ticker_a="A", ticker_b="B").collect()
    assert (pair.ticker_a, pair.ticker_b, pair.n) == ("A", "B", 4)
    assert (pair.pearson, pair.cov_samp) == (pytest.approx(-0.129701310), pytest.approx(-0.5))


def test_distinct_values_by_store(spark, tmp_path):
    at = datetime(2024, 1, 1)
    rows = [(1, 1, at, 5.0), (1, 1, at, 5.0), (2, 1, at, 5.0), (3, 1, at, 6.0), (4, None, at, float("nan")), (5, None, at, None)]
    _table(spark, tmp_path, "receipts", rows, "id long, store long, ts timestamp, values double")
    got = {r.store: (r.distinct, r.approx_distinct) for r in receipts.distinct_counts_by_store(spark, str(tmp_path)).collect()}
    assert got == {1: (2, 2), None: (0, 0)}


def test_chain_series_pairs(spark, tmp_path):
    def line(day, sales):
        return tuple({"Date": day, "Sales": sales, "Store": "1"}.get(c) for c in LEDGER_COLUMNS)

    lines = [line("2024-01-01", "1"), line("2024-01-02", "1"), line("2024-01-02", "1"), line("2024-01-03", "3"),
             line("2024-01-04", "9"), line("05.01.2024", "9")]
    _table(spark, tmp_path, "store_days", lines, ", ".join(f"{c} string" for c in LEDGER_COLUMNS))
    paid = [(1, 1, 2.0), (2, 2, 4.0), (2, 2, 4.0), (3, 3, 3.0), (4, 3, 4.0), (5, 5, 8.0)]
    _table(spark, tmp_path, "receipts", [(i, 1, datetime(2024, 1, day, 9), v) for i, day, v in paid],
           "id long, store long, ts timestamp, values double")
    [got] = ledger.chain_daily_series_correlation(spark, str(tmp_path)).collect()
    assert (got.days, got.pairs, got.spearman) == (4, 3, pytest.approx(1.0))
    assert (got.cov_samp, got.cov_pop) == (pytest.approx(2.5), pytest.approx(5 / 3))
    assert got.pearson == pytest.approx(0.9933992677987828)


def test_age_ranges_against_equal_shares(spark, tmp_path):
    _table(spark, tmp_path, "expected_shares", [("age_range", c, 0.2) for c in ("16-24", "25-34", "75+")] + [("DayOfWeek", "1", 1.0)],
           "variable string, category string, share double")
    rows = [("16-24", 4, 6), ("25 - 34", 20, None), ("75+", 15, 0), ("75+", 15, 0), (None, 9, 9), ("0-15", 9, 9)]
    _table(spark, tmp_path, "income_by_gender", [("2020-21", a, "1", m, f) for a, m, f in rows],
           "tax_year string, age_range string, income string, Male long, Female long")
    [got] = income.age_range_goodness_of_fit(spark, str(tmp_path)).collect()
    assert (got.categories, got.n, got.dof, got.reject) == (3, 60, 2, True)
    assert (got.statistic, got.p_value) == (pytest.approx(10.0), pytest.approx(0.006737947))


def test_every_covariate_candidate_has_a_row(spark, tmp_path):
    def line(i):
        sales = ["10", "20", "70", "70"][i % 4]
        return tuple({"Store": "1", "Date": f"2024-01-{i + 1:02}", "Sales": sales, "Open": "1", "DayOfWeek": "1",
                      "Promo": "1" if sales == "70" else "0", "StateHoliday": "0"}.get(c) for c in LEDGER_COLUMNS)

    _table(spark, tmp_path, "store_days", [line(i) for i in range(24)], ", ".join(f"{c} string" for c in LEDGER_COLUMNS))
    got = {r.variable: tuple(r)[1:] for r in ledger.store_day_covariate_screen(spark, str(tmp_path)).collect()}
    # SchoolHoliday is null everywhere; Promo splits the Sales buckets 10, 20 and 70 without error.
    assert got["SchoolHoliday"] == (0, 0.0, 0, 1.0, False, False)
    assert got["DayOfWeek"] == got["StateHoliday"] == (24, 0.0, 0, 1.0, False, False)
    assert got["Promo"][:3] == (24, pytest.approx(24.0), 2) and got["Promo"][4:] == (True, True)
    assert len(got) == 4


def test_income_by_age_and_gender(spark, tmp_path):
    rows = [("2020-21", "25 - 34", " 1,000.0", 3, 1), ("2020-21", "25-34", "3000", 1, 2), ("2020-21", "25-34", "9999999", 9, 9),
            ("2020-21", "25-34", "n/a", 9, 9), ("2020-21", None, "500", None, 4), ("2021-22", "75+", "0", 2, -1)]
    _table(spark, tmp_path, "income_by_gender", rows, "tax_year string, age_range string, income string, Male long, Female long")
    got = {(r.tax_year, r.age_range): tuple(r)[2:] for r in income.income_by_age_and_gender(spark, str(tmp_path)).collect()}
    assert got == {
        ("2020-21", "25-34"): (4, 3, 1500.0, pytest.approx(7000 / 3), 1000.0, 3000.0, -2.0),
        ("2020-21", None): (0, 4, None, 500.0, None, 500.0, None),
        ("2021-22", "75+"): (2, 0, 0.0, None, 0.0, None, None)}
