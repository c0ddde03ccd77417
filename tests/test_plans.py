"""Physical plans: scans read only the needed columns, filters reach the
scan, no row-at-a-time Python runs, and no window orders a whole group's
values in one task."""

import os
import re

import pytest

from statframe.plans import income, ledger, quotes, receipts
from tests.conftest import data_root


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan" in line]


@pytest.fixture(scope="module")
def d():
    return os.path.join(data_root(), "sf0.01")


def test_income_jobs_read_only_three_columns(spark, d):
    for job in (income.income_table_read, income.income_gender_chi_square, income.income_bucketize):
        for line in scans(plan_of(job(spark, d))):
            read = re.search(r"FileScan \w+ \[([^\]]*)\]", line).group(1)
            names = {c.split("#")[0] for c in read.split(",")}
            assert names <= {"income", "Male", "Female"}, names


def test_receipt_jobs_prune_columns(spark, d):
    for line in scans(plan_of(receipts.receipt_outlier_rows(spark, d))):
        assert "gross_values" not in line
    for line in scans(plan_of(receipts.receipt_quartiles_by_store(spark, d))):
        assert "ReadSchema: struct<id:bigint,store:bigint,values:double>" in line


def test_ticker_filter_reaches_the_scan(spark, d):
    plan = plan_of(quotes.stock_series_align(spark, d, "ZQAAAA", "ZQAAAB"))
    assert all("EqualTo(Ticker" in line for line in scans(plan))


JOBS = [
    receipts.receipt_quartiles_by_store,
    receipts.receipt_ecdf_by_store,
    receipts.receipt_outlier_report_by_store,
    receipts.receipt_top_values_by_store,
    receipts.receipt_zscore_by_store,
    receipts.receipt_summary_by_store,
    receipts.receipt_bootstrap_ci_by_store,
    receipts.receipt_bootstrap_median_ci,
    ledger.sales_midrank,
    ledger.sales_customers_spearman_by_store,
    ledger.store_day_covariate_screen,
    income.income_chi_square_by_tax_year,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_row_python_and_no_whole_group_value_windows(spark, d, job):
    plan = plan_of(job(spark, d))
    assert "BatchEvalPython" not in plan
    assert "ArrowEvalPython" not in plan or job is receipts.receipt_bootstrap_median_ci
    for spec in re.findall(r"windowspecdefinition\(([^)]*)\)", plan):
        order = re.findall(r"([\w]+)#\d+L? (?:ASC|DESC)", spec)
        if order and order[0] in ("value", "Sales", "__x", "x", "y", "adj_a", "adj_b"):
            assert "__slab" in spec or "__q" in spec or "replicate" in spec, spec


def test_top_values_limit_per_task_before_shuffle(spark, d):
    plan = plan_of(receipts.receipt_top_values_by_store(spark, d))
    assert "WindowGroupLimit" in plan and "Partial" in plan
