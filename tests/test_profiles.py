"""Profile jobs against plain Python over the same small tables."""

import numpy as np
import pandas as pd
import pytest

from statframe.plans import income, quotes, receipts


def test_weekday_shares(spark, sf0001):
    got = receipts.receipt_weekday_share_by_store(spark, sf0001).toPandas()
    rows = pd.read_parquet(f"{sf0001}/receipts.parquet").drop_duplicates("id")
    rows["weekday"] = rows["ts"].dt.weekday + 1
    expected = rows.groupby(["store", "weekday"], dropna=False).agg(receipts=("id", "size"), n=("values", "count"), total=("values", "sum"))
    expected["share"] = expected["total"] / expected.groupby("store", dropna=False)["total"].transform("sum")
    got = got.set_index(["store", "weekday"]).sort_index()
    pd.testing.assert_frame_equal(got, expected.sort_index(), check_dtype=False, check_index_type=False)


def test_ticker_risk(spark, tmp_path):
    days = pd.date_range("2024-01-01", periods=5).date
    rows = [("A", d, p) for d, p in zip(days, [10.0, 12.0, 6.0, None, 9.0])] + [("B", d, 5.0) for d in days[:3]] + [("C", days[0], 1.0)]
    spark.createDataFrame([*rows, rows[0]], "Ticker string, Date date, AdjClose double").write.parquet(f"{tmp_path}/quotes.parquet")
    got = {r.Ticker: r for r in quotes.ticker_risk_profile(spark, str(tmp_path)).collect()}
    moves = [0.2, -0.5, 0.5]
    a = got["A"]
    assert (a.returns, a.max_drawdown, a.worst_return) == (3, -0.5, -0.5)
    assert a.mean_return == pytest.approx(np.mean(moves)) and a.volatility == pytest.approx(np.std(moves, ddof=1))
    assert a.market_correlation == pytest.approx(np.corrcoef(moves, [0.1, -0.25, 0.5])[0, 1])
    assert (got["B"].returns, got["B"].market_correlation) == (2, None)
    assert (got["C"].returns, got["C"].mean_return, got["C"].max_drawdown) == (0, None, 0.0)


def test_income_bands(spark, tmp_path):
    rows = [("2020-21", "0", 10, 20), ("2020-21", " 10,000", 9, 9), ("2020-21", "10000", 30, 20), ("2020-21", "1000000.0", 5, None),
            ("2020-21", "9999999", 7, 7), ("2020-21", "5000", 10, 10)]
    spark.createDataFrame(rows, "tax_year string, income string, Male long, Female long").write.parquet(f"{tmp_path}/income_by_gender.parquet")
    got = income.income_band_gender_test(spark, str(tmp_path)).orderBy("band").collect()
    assert [(r.band, r.male, r.female) for r in got] == [(0, 20, 30), (1, 30, 20), (2, 0, 0), (3, 0, 0), (4, 0, 0), (5, 5, 0)]
    assert got[0].expected_male == pytest.approx(50 * 55 / 105) and got[2].expected_female == 0.0
    table = np.array([[20, 30], [30, 20], [5, 0]])
    expected = table.sum(1, keepdims=True) * table.sum(0) / table.sum()
    assert got[0].statistic == pytest.approx(((table - expected) ** 2 / expected).sum()) and got[0].dof == 2
