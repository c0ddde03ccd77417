"""Completed series, forecasts and distribution tests against plain Python on tables made up for the tests."""

import math
import random

from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from statframe.operators.inference import distribution_test
from statframe.plans import receipts
from statframe.plans import store_calendar as jobs
from statframe.sources.ledger import LEDGER_COLUMNS


def _ledger(spark, folder, rows):
    lines = [tuple({k: None if v is None else str(v) for k, v in r.items()}.get(c) for c in LEDGER_COLUMNS) for r in rows]
    spark.createDataFrame(lines, ", ".join(f"{c} string" for c in LEDGER_COLUMNS)).write.parquet(f"{folder}/store_days.parquet")


def _quantile(values, percent):
    return sorted(values)[max(0, -(-percent * len(values) // 100) - 1)]


def test_series_has_every_day(spark, tmp_path):
    rng, start = random.Random(3), date(2024, 1, 1)
    rows = [{"Store": store, "Date": start + timedelta(k), "Open": rng.choice([0, 1, 1, 1, None]),
             "Sales": rng.choice([None, 0, 5000, *range(90, 110)])}
            for store in (1, 2) for k in range(0, 90) if rng.random() < 0.8 or k in (0, 89)]
    rows += [{"Store": 3, "Date": start}, {"Store": 3, "Date": start + timedelta(2), "Sales": 7, "Open": 1}]
    _ledger(spark, tmp_path, rows)
    given = {(r["Store"], r["Date"]): (r.get("Open"), r.get("Sales")) for r in rows}
    wanted = {}
    for store, days in ((1, 90), (2, 90), (3, 3)):
        for day in (start + timedelta(k) for k in range(days)):
            is_open, reported = given.get((store, day), (None, None))
            peers = [s for (other, d), (o, s) in given.items() if other == store and d.weekday() == day.weekday()
                     and s is not None and (is_open is None or o == is_open)]
            q1, usual, q3 = (_quantile(peers, p) for p in (25, 50, 75)) if peers else (None,) * 3
            out = reported is not None and not q1 - 1.5 * (q3 - q1) <= reported <= q3 + 1.5 * (q3 - q1)
            wanted[store, day] = (day.weekday() + 1, is_open, reported, usual, usual if reported is None else reported, out)
    got = jobs.store_sales_series(spark, str(tmp_path)).collect()
    assert len(got) == len(wanted) and {(r.Store, r.Date): tuple(r)[2:] for r in got} == wanted
    assert any(r.outlier for r in got) and any(r.usual is None for r in got)


def test_forecast_learns_promotions_from_the_past_only(spark, tmp_path):
    start = date(2024, 1, 1)

    def rows(last_sales):
        for store in (1, 2):
            for k in range(70):
                day = start + timedelta(k)
                promo = int((k // 7 + store) % 3 == 0)
                sales = 100 * store * (1 + day.weekday()) * (1.5 if promo else 1)
                yield {"Store": store, "Date": day, "Open": 1, "Promo": promo, "Sales": sales if k < 56 else last_sales or sales}
        yield {"Store": 1, "Date": start + timedelta(70), "Open": 0, "Promo": 0, "Sales": 0}
        yield {"Store": 9, "Date": start + timedelta(69), "Open": 1, "Promo": 0, "Sales": 5}

    found = []
    for name, last_sales in (("true", None), ("other", 1)):
        _ledger(spark, tmp_path / name, rows(last_sales))
        found.append({(r.Store, r.Date): r for r in jobs.store_sales_forecast(spark, str(tmp_path / name)).collect()})
    true, other = found
    assert len(true) == 29 and {k: r.forecast for k, r in true.items()} == {k: r.forecast for k, r in other.items()}
    new = true.pop((9, start + timedelta(69)))
    assert (new.usual, new.forecast) == (None, None)
    assert all(r.forecast == pytest.approx(r.Sales) for r in true.values())
    assert any(r.usual != pytest.approx(r.Sales) for r in true.values())


def test_stores_against_all_others(spark, tmp_path):
    rng = random.Random(8)
    values = {1: [rng.randint(0, 30) for _ in range(300)], 2: [rng.randint(0, 30) for _ in range(80)],
              None: [rng.randint(9, 40) for _ in range(60)], 4: [-1.0], 5: [float("inf"), 3.0]}
    rows = [(store, float(v)) for store, of_store in values.items() for v in of_store]
    rows += [(6, None), (1, None), (1, float("nan"))]
    at = datetime(2024, 1, 1)
    table = [(i, s, at, v) for i, (s, v) in enumerate(rows)]
    spark.createDataFrame(table + table[:50], "id long, store long, ts timestamp, values double").write.parquet(
        f"{tmp_path}/receipts.parquet")
    got = {r.store: r for r in receipts.receipt_distribution_test_by_store(spark, str(tmp_path)).collect()}
    assert got.keys() == values.keys()
    every = defaultdict(list)
    for store, of_store in values.items():
        for other in values:
            every[other, other == store].extend(of_store)
    points = {v for of_store in values.values() for v in of_store}
    for store, r in got.items():
        own, rest = every[store, True], every[store, False]
        gaps = [sum(v <= x for v in own) / len(own) - sum(v <= x for v in rest) / len(rest) for x in points]
        assert (r.n, r.others) == (len(own), len(rest))
        assert (r.smaller, r.larger) == (pytest.approx(max(0, *gaps)), pytest.approx(max(0, *[-g for g in gaps])))
        t = r.distance * math.sqrt(len(own) * len(rest) / (len(own) + len(rest)))
        p = 2 * sum((-1) ** (j - 1) * math.exp(-2 * j * j * t * t) for j in range(1, 200))
        assert r.p_value == pytest.approx(p, abs=1e-12) and r.different == (p < 0.01)
    assert got[None].different and not got[2].different


def test_group_without_others(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0)], "g string, v double")
    assert [tuple(r) for r in distribution_test(df, "v", ["g"]).collect()] == [("a", 2, 0, *[None] * 5)]
    two = distribution_test(spark.createDataFrame([("a", 1.0), ("b", 1.0)], "g string, v double"), "v", ["g"]).collect()
    assert {tuple(r)[1:] for r in two} == {(1, 1, 0.0, 0.0, 0.0, 1.0, False)}
    assert distribution_test(df.limit(0), "v", ["g"]).collect() == []
