"""Jobs on tables made up for the tests, against numpy or the laws their results obey."""

import random

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from statframe.functions.chisq import chi2_upper_tail
from statframe.plans import income, ledger, quotes, receipts, store_calendar
from statframe.sources.ledger import LEDGER_COLUMNS

RNG = random.Random(21)
AT = datetime(2024, 3, 1, 10)
RECEIPTS = [(i, store, AT, round(RNG.lognormvariate(3, 0.6), 2), None if i % 9 == 0 else round(RNG.uniform(20, 60), 2))
            for i, store in enumerate([1] * 300 + [2] * 120 + [None] * 40)]
RECEIPTS += [(900, 7, AT, None, 5.0), (901, 7, AT, float("nan"), None), (902, 8, AT, 12.5, 12.5), (903, 1, AT, None, 9.0)]
DAYS = [(store, date(2024, 1, 1) + timedelta(k), RNG.randint(200, 900), int(RNG.random() < 0.4), int(RNG.random() < 0.2))
        for store in (1, 2) for k in range(90)]
SALES = [round(1500 * store + 6 * customers + 900 * promo + RNG.gauss(0, 150)) for store, _, customers, promo, _ in DAYS]
INCOMES = [(year, str(RNG.randint(0, 60) * 1000), RNG.randint(0, 30), RNG.choice([None, *range(20)]))
           for year in ("2020-21", "2021-22", None) for _ in range(25)] + [("2021-22", "a lot", 9, 9), ("1999-00", "7", 4, 2)]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("jobs"))
    lines = [tuple({"Store": str(s), "Date": str(d), "DayOfWeek": str(d.weekday() + 1), "Sales": str(x), "Customer": str(c),
                    "Open": "1", "Promo": str(p), "SchoolHoliday": str(h), "StateHoliday": "0"}[k] for k in LEDGER_COLUMNS)
             for (s, d, c, p, h), x in zip(DAYS, SALES)]
    prices = [("A", date(2024, 1, k), float(RNG.randint(1, 9))) for k in range(1, 29)]
    prices += [("B", d, None if d.day == 4 else x + RNG.randint(0, 5)) for _, d, x in prices if d.day % 5]
    for name, rows, schema in [
            ("receipts", RECEIPTS + RECEIPTS[:70], "id long, store long, ts timestamp, values double, gross_values double"),
            ("store_days", lines, ", ".join(f"{c} string" for c in LEDGER_COLUMNS)),
            ("income_by_gender", INCOMES, "tax_year string, income string, Male long, Female long"),
            ("quotes", prices + prices[:3], "Ticker string, Date date, AdjClose double")]:
        spark.createDataFrame(rows, schema).write.parquet(f"{out}/{name}.parquet")
    return out


def _usable(column):
    return np.array([r[column] for r in RECEIPTS if r[column] is not None and r[column] == r[column]])


def _by_store():
    found = defaultdict(list)
    for _, store, _, value, _ in RECEIPTS:
        found[store] += [value] if value is not None and value == value else []
    return {store: np.array(values) for store, values in found.items()}


def _near(value):
    return None if value is None or value != value else pytest.approx(value)


def _moments(x):
    pop, samp = (x.var(), x.var(ddof=1) if len(x) > 1 else None) if len(x) else (None, None)
    return {"count": len(x), "distinct": len(set(x)), "sum": _near(x.sum()), "mean": _near(x.mean()) if len(x) else None,
            "avg": _near(x.mean()) if len(x) else None, "min": x.min() if len(x) else None, "max": x.max() if len(x) else None,
            "var_pop": _near(pop), "stddev_pop": _near(pop and pop**0.5), "var_samp": _near(samp), "variance": _near(samp),
            "stddev": _near(samp and samp**0.5), "stddev_samp": _near(samp and samp**0.5)}


def test_receipt_summaries(spark, data_dir):
    values = _by_store()
    got = {r.store: r.asDict() for r in receipts.receipt_summary_by_store(spark, data_dir).collect()}
    assert {s: {k: v for k, v in r.items() if k not in ("store", "approx_distinct")} for s, r in got.items()} == {
        s: _moments(x) for s, x in values.items()}
    for r in receipts.receipt_quantiles_approx_by_store(spark, data_dir).collect():
        x = values.pop(r.store)
        assert (r.n, r.min, r.max, r.iqr) == (len(x), x.min(), x.max(), r.q3 - r.q1)
        for p, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert v in x and (x < v).sum() <= (p + 0.05) * len(x) and (x <= v).sum() >= (p - 0.05) * len(x)
    assert list(values) == [7]


def test_user_aggregates_beside_builtin_ones(spark, data_dir):
    got = {r.store: r for r in receipts.user_defined_aggregate(spark, data_dir).collect()}
    for store, x in _by_store().items():
        r = got[store]
        assert r.n == len(x)
        if len(x):
            assert (r.mean, r.rms) == (pytest.approx(x.mean()), pytest.approx(np.sqrt((x**2).mean())))
            assert r.share_below_30 == pytest.approx((x < 30).mean())


def test_profile_of_sales(spark, data_dir):
    [r] = ledger.store_sales_profile(spark, data_dir).collect()
    x = np.array(SALES, float)
    assert r.rows == len(x) and {k: r[k] for k in _moments(x)} == _moments(x)
    for p, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
        assert v in x and (x < v).sum() <= (p + 0.01) * len(x) and (x <= v).sum() >= (p - 0.01) * len(x)
    spread = 1.5 * (r.q3 - r.q1)
    assert r.outliers == ((x < r.q1 - spread) | (x > r.q3 + spread)).sum()


def test_scaled_vectors(spark, data_dir):
    x = np.array([(s, c) for (_, _, c, _, _), s in zip(DAYS, SALES)], float)
    z = (x - x.mean(0)) / x.std(0, ddof=1)
    got = {(r.Store, r.Date): r for r in ledger.sales_standard_scale(spark, data_dir).collect()}
    assert len(got) == len(x)
    for (store, day, *_), own, scaled in zip(DAYS, x, z):
        assert got[store, str(day)].features == list(own) and got[store, str(day)].features_z == pytest.approx(list(scaled))


def test_sales_model(spark, data_dir):
    got = {r.term: r for r in store_calendar.sales_explanatory_model(spark, data_dir).collect()}
    design = np.array([[1, c, p, h, *[d.weekday() == k for k in range(1, 7)]] for _, d, c, p, h in DAYS], float)
    b, left, *_ = np.linalg.lstsq(design, np.array(SALES, float))
    errors = np.sqrt(left[0] / (len(DAYS) - 10) * np.diag(np.linalg.inv(design.T @ design)))
    names = ["intercept", "CustomerInt", "Promo", "SchoolHoliday", *[f"DayOfWeek_{d}" for d in range(2, 8)]]
    assert got.keys() == set(names)
    for name, slope, error in zip(names, b, errors):
        assert (got[name].coefficient, got[name].std_error, got[name].n) == (pytest.approx(slope), pytest.approx(error), len(DAYS))


def test_pair_of_prices(spark, data_dir):
    table = {(r.Ticker, r.Date): r.AdjClose for r in spark.read.parquet(f"{data_dir}/quotes.parquet").collect()}
    pairs = np.array([(x, table["B", d]) for (t, d), x in table.items() if t == "A" and table.get(("B", d)) is not None])
    ranks = np.array([[(c < v).sum() + ((c == v).sum() + 1) / 2 for v in c] for c in pairs.T])
    [r] = quotes.stock_pair_correlation(spark, data_dir, ticker_a="A", ticker_b="B").collect()
    assert (r.days, r.pairs) == (28, len(pairs)) and len(pairs) == 22
    assert (r.pearson, r.spearman) == (pytest.approx(np.corrcoef(pairs.T)[0, 1]), pytest.approx(np.corrcoef(ranks)[0, 1]))
    assert (r.cov_samp, r.cov_pop) == (pytest.approx(np.cov(pairs.T)[0, 1]), pytest.approx(np.cov(pairs.T, ddof=0)[0, 1]))


def _independence(rows):
    """Buckets, total, statistic, degrees of freedom, kept cells and least cell."""
    rows = [(float(i), m or 0, f or 0) for _, i, m, f in rows if i.isdigit()]
    low, high = min(rows)[0], max(rows)[0]
    inner = [low + k * (high - low) / 6 for k in range(1, 6)]
    cells = np.zeros((6, 2))
    for i, m, f in rows:
        cells[sum(s <= i for s in inner)] += (m, f)
    cells = cells[cells.any(1)][:, cells.any(0)]
    expected = np.outer(cells.sum(1), cells.sum(0)) / cells.sum()
    return len(cells), cells.sum(), ((cells - expected) ** 2 / expected).sum(), (len(cells) - 1) * (cells.shape[1] - 1), cells


def test_gender_and_income(spark, data_dir):
    def same(r, rows):
        buckets, n, statistic, dof, _ = _independence(rows)
        p = chi2_upper_tail(statistic, dof) if dof and statistic else 1.0
        assert (r.buckets, r.n, r.dof, r.reject) == (buckets, n, dof, p < 0.05)
        assert (r.statistic, r.p_value) == (pytest.approx(statistic), pytest.approx(p))

    same(income.income_gender_chi_square(spark, data_dir).first(), INCOMES)
    years = {r.tax_year: r for r in income.income_chi_square_by_tax_year(spark, data_dir).collect()}
    assert years.keys() == {year for year, *_ in INCOMES}
    for year in ("2020-21", "2021-22", None):
        same(years[year], [r for r in INCOMES if r[0] == year])
    assert (years["1999-00"].buckets, years["1999-00"].n, years["1999-00"].dof, years["1999-00"].p_value) == (1, 6, 0, 1.0)
    [r] = income.income_chi_square_applicability(spark, data_dir).collect()
    cells = _independence(INCOMES)[-1]
    assert (r.cells, r.min_observed, r.applicable) == (cells.size, cells.min(), cells.min() >= 5)


def test_resampled_receipts(spark, data_dir):
    first, again, other = (Counter(r.id for r in receipts.receipt_resample(spark, data_dir, seed=s).collect()) for s in (5, 5, 6))
    n = len(RECEIPTS)
    assert first == again != other and first.keys() <= {r[0] for r in RECEIPTS}
    for drawn in (first, other):
        assert abs(drawn.total() - n) <= 5 * n**0.5 and abs(len(drawn) - 0.632 * n) <= 5 * (0.233 * n) ** 0.5 + 1


def _fits(r, estimate, error):
    assert r.low < estimate < r.high and abs((r.low + r.high) / 2 - estimate) < 0.5 * error
    assert 0.7 < (r.high - r.low) / (3.92 * error) < 1.3


def test_bootstrap_of_means(spark, data_dir):
    x, gross = _usable(3), _usable(4)
    [r] = receipts.receipt_bootstrap_mean_test(spark, data_dir).collect()
    assert (r.n, r.mean, r.h0_mean, r.rejected) == (len(x), pytest.approx(x.mean()), 30.0, not r.low < 30 < r.high)
    _fits(r, x.mean(), x.std() / len(x) ** 0.5)
    [r] = receipts.receipt_bootstrap_diff_test(spark, data_dir).collect()
    assert (r.n1, r.n2, r.diff, r.second_greater) == (len(x), len(gross), pytest.approx(gross.mean() - x.mean()), r.low > 0)
    _fits(r, r.diff, (x.var() / len(x) + gross.var() / len(gross)) ** 0.5)
    off, on = (np.array([s for d, s in zip(DAYS, SALES) if d[3] == promo], float) for promo in (0, 1))
    [r] = ledger.promo_bootstrap_diff_test(spark, data_dir).collect()
    assert (r.n1, r.n2, r.diff, r.second_greater) == (len(off), len(on), pytest.approx(on.mean() - off.mean()), r.low > 0)
    _fits(r, r.diff, (off.var() / len(off) + on.var() / len(on)) ** 0.5)


def test_bootstrap_by_store_and_of_quantiles(spark, data_dir):
    values = {s: x for s, x in _by_store().items() if len(x)}
    means = {r.store: r for r in receipts.receipt_bootstrap_ci_by_store(spark, data_dir).collect()}
    tops = {r.store: r for r in receipts.receipt_bootstrap_quantile_ci_by_store(spark, data_dir).collect()}
    assert means.keys() == tops.keys() == values.keys()
    for store, x in values.items():
        r, top = means[store], tops[store]
        assert (r.n, r.mean, top.n) == (len(x), pytest.approx(x.mean()), len(x))
        assert top.quantile == np.sort(x)[-(-9 * len(x) // 10) - 1] and {top.low, top.high} <= set(x)
        assert top.low <= top.quantile <= top.high
        if len(x) >= 100:
            _fits(r, x.mean(), x.std() / len(x) ** 0.5)
    x = _usable(3)
    [r] = receipts.receipt_bootstrap_median_ci(spark, data_dir).collect()
    n, root = len(x), len(x) ** 0.5
    assert (r.n, r.median) == (n, np.sort(x)[-(-n // 2) - 1])
    assert n / 2 - 1.5 * root <= (x <= r.low).sum() and (x < r.low).sum() + 1 <= n / 2 - 0.5 * root
    assert n / 2 + 0.5 * root <= (x <= r.high).sum() and (x < r.high).sum() + 1 <= n / 2 + 1.5 * root
