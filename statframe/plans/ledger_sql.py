"""DuckDB SQL stating what the ledger jobs return, over the raw ``store_days``
table. Used to check the Spark jobs on sample data."""

from __future__ import annotations


def _numeral(col: str) -> str:
    return f"regexp_replace(\"{col}\", '^\\s+|\\s+$', '', 'g')"


def _to_int(col: str) -> str:
    t = _numeral(col)
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?') "
        f"THEN TRY_CAST(regexp_extract({t}, '^[+-]?[0-9]+') AS INTEGER) END"
    )


def _to_double(col: str) -> str:
    t = _numeral(col)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({t} AS DOUBLE) END"


_HEADER = " AND ".join(
    f"\"{c}\" IS NOT DISTINCT FROM '{c}'"
    for c in ["Store", "DayOfWeek", "Date", "Sales", "Customer", "Open", "Promo",
              "StateHoliday", "SchoolHoliday"]
)

# Typed store rows as a common table expression named ``typed``.
TYPED_CTE = f"""typed AS (
  SELECT "Date", {_to_int('Store')} AS Store, {_to_int('DayOfWeek')} AS DayOfWeek,
         {_to_int('Customer')} AS CustomerInt, {_to_int('Promo')} AS Promo,
         {_to_int('Open')} AS "Open", StateHoliday, SchoolHoliday,
         {_to_double('Sales')} AS Sales, Customer
  FROM store_days WHERE NOT ({_HEADER})
)"""

TYPED_STORE_ROWS_SQL = f"WITH {TYPED_CTE} SELECT * FROM typed"

STORE_DAYS_DESCRIBE_SQL = f"WITH {TYPED_CTE} " + " UNION ALL ".join(
    [
        f"SELECT '{c}' AS \"column\", count({c}) AS count, avg({c}::DOUBLE) AS mean, "
        f"stddev_samp({c}::DOUBLE) AS stddev, var_samp({c}::DOUBLE) AS variance, "
        f"min({c})::DOUBLE AS min_value, max({c})::DOUBLE AS max_value, "
        f"NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text FROM typed"
        for c in ["Store", "DayOfWeek", "CustomerInt", "Promo", '"Open"', "Sales"]
    ]
    + [
        f"SELECT '{c}', count(\"{c}\"), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, "
        f"NULL::DOUBLE, min(\"{c}\"), max(\"{c}\") FROM typed"
        for c in ["Date", "StateHoliday", "SchoolHoliday", "Customer"]
    ]
).replace("'\"Open\"'", "'Open'")

SALES_SUMMARY_BY_WEEKDAY_PROMO_SQL = f"""WITH {TYPED_CTE}
SELECT DayOfWeek, Promo, count(Sales) AS n, avg(Sales) AS mean, stddev_samp(Sales) AS stddev_samp,
       min(Sales) AS min, max(Sales) AS max, coalesce(sum(Sales), 0.0) AS sum
FROM typed WHERE "Open" = 1 GROUP BY DayOfWeek, Promo"""

NUMERIC_PROJECTION_SQL = f"""WITH {TYPED_CTE}
SELECT coalesce(Store::DOUBLE, 0.0) AS Store, coalesce(DayOfWeek::DOUBLE, 0.0) AS DayOfWeek,
       coalesce(CustomerInt::DOUBLE, 0.0) AS CustomerInt, coalesce(Promo::DOUBLE, 0.0) AS Promo,
       coalesce("Open"::DOUBLE, 0.0) AS "Open", coalesce(Sales, 0.0) AS Sales FROM typed"""

DROP_INCOMPLETE_STORE_ROWS_SQL = f"""WITH {TYPED_CTE}
SELECT * FROM typed WHERE "Date" IS NOT NULL AND Store IS NOT NULL AND DayOfWeek IS NOT NULL
  AND CustomerInt IS NOT NULL AND Promo IS NOT NULL AND "Open" IS NOT NULL
  AND StateHoliday IS NOT NULL AND SchoolHoliday IS NOT NULL AND Sales IS NOT NULL
  AND NOT isnan(Sales) AND Customer IS NOT NULL"""

FILL_MISSING_STORE_ROWS_SQL = f"""WITH {TYPED_CTE}
SELECT "Date", coalesce(Store, 0) AS Store, coalesce(DayOfWeek, 0) AS DayOfWeek,
       coalesce(CustomerInt, 0) AS CustomerInt, coalesce(Promo, 0) AS Promo,
       coalesce("Open", 0) AS "Open", StateHoliday, SchoolHoliday,
       coalesce(Sales, 0.0) AS Sales, Customer FROM typed"""

SALES_VALUE_COUNTS_SQL = f"""WITH {TYPED_CTE}
SELECT Sales, count(*) AS Sales_distCount FROM typed GROUP BY Sales"""

SALES_WITH_VALUE_COUNT_SQL = f"""WITH {TYPED_CTE},
c AS (SELECT Sales, count(*) AS n FROM typed WHERE Sales IS NOT NULL GROUP BY Sales)
SELECT t.*, c.n AS Sales_distCount FROM typed t JOIN c ON t.Sales = c.Sales"""

SALES_WITH_PMF_SQL = f"""WITH {TYPED_CTE},
c AS (SELECT Sales, count(*) AS n FROM typed WHERE Sales IS NOT NULL GROUP BY Sales)
SELECT t.*, c.n / (SELECT count(*) FROM typed) AS Sales_pmf FROM typed t JOIN c ON t.Sales = c.Sales"""

SALES_COUNT_OF_VALUE_SQL = f"""WITH {TYPED_CTE}
SELECT 934.0::DOUBLE AS value, count(*) FILTER (WHERE Sales = 934.0) AS n FROM typed"""

SALES_MODE_BY_STORE_SQL = f"""WITH {TYPED_CTE},
c AS (SELECT Store, Sales, count(*) AS cnt FROM typed WHERE Sales IS NOT NULL GROUP BY Store, Sales)
SELECT Store, Sales AS mode, cnt FROM c
QUALIFY row_number() OVER (PARTITION BY Store ORDER BY cnt DESC, Sales ASC) = 1"""

SALES_TOP_VALUES_SQL = f"""WITH {TYPED_CTE},
c AS (SELECT Sales, count(*) AS count FROM typed WHERE Sales IS NOT NULL GROUP BY Sales)
SELECT (row_number() OVER (ORDER BY count DESC, Sales ASC))::INTEGER AS rank, Sales, count FROM c
ORDER BY count DESC, Sales ASC LIMIT 5"""

TOP_SALES_DAYS_SQL = f"""WITH {TYPED_CTE}
SELECT (row_number() OVER (ORDER BY Sales DESC, Store ASC NULLS FIRST, "Date" ASC NULLS FIRST))::INTEGER AS rank,
       Store, "Date", Sales FROM typed WHERE Sales IS NOT NULL
ORDER BY Sales DESC, Store ASC NULLS FIRST, "Date" ASC NULLS FIRST LIMIT 10"""

FREQUENT_ITEMS_EXACT_SQL = f"""WITH {TYPED_CTE},
total AS (SELECT count(*) AS N FROM typed)
SELECT 'Sales' AS "column", Sales AS sales_value, NULL::VARCHAR AS customer_value, count(*) AS n,
       count(*) / any_value(N) AS share
FROM typed, total WHERE Sales IS NOT NULL GROUP BY Sales HAVING count(*) > 0.4 * any_value(N)
UNION ALL
SELECT 'Customer', NULL::DOUBLE, Customer, count(*), count(*) / any_value(N)
FROM typed, total WHERE Customer IS NOT NULL GROUP BY Customer HAVING count(*) > 0.4 * any_value(N)"""

SALES_QUANTILE_OUTLIERS_SQL = f"""WITH {TYPED_CTE},
v AS (SELECT Store, "Date", Sales FROM typed WHERE Sales IS NOT NULL),
c AS (SELECT Sales, count(*) AS n FROM v GROUP BY Sales),
cc AS (SELECT Sales, sum(n) OVER (ORDER BY Sales) AS cum, sum(n) OVER () AS total FROM c),
q AS (SELECT min(Sales) FILTER (WHERE cum >= 0.05 * total) AS ql,
             min(Sales) FILTER (WHERE cum >= 0.95 * total) AS qu FROM cc),
f AS (SELECT ql - 1.5 * (qu - ql) AS low_fence, qu + 1.5 * (qu - ql) AS high_fence FROM q)
SELECT Store, "Date", Sales, low_fence, high_fence FROM v, f
WHERE Sales < low_fence OR Sales > high_fence"""

SALES_HISTOGRAM_SQL = f"""WITH {TYPED_CTE},
v AS (SELECT Sales AS x FROM typed WHERE Sales IS NOT NULL AND isfinite(Sales)),
s AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
b AS (SELECT CASE WHEN hi = lo THEN 0 ELSE least(floor((x - lo) / ((hi - lo) / 10.0)), 9) END::INTEGER AS bin
      FROM v, s),
c AS (SELECT bin, count(*) AS count FROM b GROUP BY bin),
bins AS (SELECT generate_series::INTEGER AS bin, lo, hi FROM s,
         generate_series(0, CASE WHEN hi = lo THEN 0 ELSE 9 END))
SELECT bins.bin, lo + bins.bin * ((hi - lo) / 10.0) AS start_point,
       CASE WHEN bins.bin = CASE WHEN hi = lo THEN 0 ELSE 9 END THEN hi
            ELSE lo + (bins.bin + 1) * ((hi - lo) / 10.0) END AS end_point,
       coalesce(c.count, 0) AS count
FROM bins LEFT JOIN c ON bins.bin = c.bin"""

SALES_MIDRANK_SQL = f"""WITH {TYPED_CTE},
c AS (SELECT Sales, count(*) AS n FROM typed WHERE Sales IS NOT NULL GROUP BY Sales)
SELECT Sales, n, sum(n) OVER (ORDER BY Sales) AS cum_n,
       sum(n) OVER (ORDER BY Sales) - (n - 1) / 2.0 AS midrank FROM c"""

SALES_CUSTOMERS_CORRELATION_BY_STORE_SQL = f"""WITH {TYPED_CTE},
p AS (SELECT Store, CASE WHEN Sales IS NOT NULL AND CustomerInt IS NOT NULL THEN Sales END AS x,
             CASE WHEN Sales IS NOT NULL AND CustomerInt IS NOT NULL THEN CustomerInt::DOUBLE END AS y
      FROM typed)
SELECT Store, count(x) AS pairs,
       covar_pop(x, y) / nullif(stddev_pop(x) * stddev_pop(y), 0) AS pearson,
       covar_pop(x, y) AS cov_pop, covar_samp(x, y) AS cov_samp
FROM p GROUP BY Store"""

SALES_CUSTOMERS_SPEARMAN_BY_STORE_SQL = f"""WITH {TYPED_CTE},
p AS (SELECT Store, Sales AS x, CustomerInt::DOUBLE AS y FROM typed
      WHERE Sales IS NOT NULL AND CustomerInt IS NOT NULL),
r AS (SELECT Store,
             rank() OVER (PARTITION BY Store ORDER BY x) + (count(*) OVER (PARTITION BY Store, x) - 1) / 2.0 AS rx,
             rank() OVER (PARTITION BY Store ORDER BY y) + (count(*) OVER (PARTITION BY Store, y) - 1) / 2.0 AS ry
      FROM p),
s AS (SELECT Store, count(*) AS pairs,
             covar_pop(rx, ry) / nullif(stddev_pop(rx) * stddev_pop(ry), 0) AS spearman
      FROM r GROUP BY Store)
SELECT t.Store, coalesce(s.pairs, 0) AS pairs, s.spearman
FROM (SELECT DISTINCT Store FROM typed) t LEFT JOIN s ON t.Store IS NOT DISTINCT FROM s.Store"""

SALES_ZSCORE_SQL = f"""WITH {TYPED_CTE},
v AS (SELECT Store, "Date", Sales FROM typed WHERE Sales IS NOT NULL),
m AS (SELECT avg(Sales) AS mean, stddev_samp(Sales) AS s FROM v)
SELECT Store, "Date", Sales, (Sales - mean) / nullif(s, 0) AS z FROM v, m"""

SALES_VECTOR_ASSEMBLE_SQL = f"""WITH {TYPED_CTE}
SELECT Store, "Date", [Sales, CustomerInt::DOUBLE] AS features FROM typed
WHERE Sales IS NOT NULL AND NOT isnan(Sales) AND CustomerInt IS NOT NULL"""

PROMO_EFFECT_SIZE_SQL = f"""WITH {TYPED_CTE},
v AS (SELECT Promo, Sales FROM typed WHERE "Open" = 1 AND Sales IS NOT NULL),
g AS (SELECT count(Sales) FILTER (WHERE Promo = 1) AS n1, count(Sales) FILTER (WHERE Promo = 0) AS n2,
             avg(Sales) FILTER (WHERE Promo = 1) AS mean1, avg(Sales) FILTER (WHERE Promo = 0) AS mean2,
             var_samp(Sales) FILTER (WHERE Promo = 1) AS v1, var_samp(Sales) FILTER (WHERE Promo = 0) AS v2
      FROM v)
SELECT n1, n2, mean1, mean2,
       (mean1 - mean2) / nullif(sqrt((n1 * v1 + n2 * v2) / (n1 + n2)), 0) AS d,
       (mean1 - mean2) / nullif(sqrt(((n1 - 1) * v1 + (n2 - 1) * v2) / (n1 + n2 - 2)), 0) AS d_textbook
FROM g"""

SALES_ECDF_BY_WEEKDAY_SQL = f"""WITH {TYPED_CTE},
c AS (SELECT DayOfWeek, Sales, count(*) AS n FROM typed
      WHERE "Open" = 1 AND Sales IS NOT NULL GROUP BY DayOfWeek, Sales)
SELECT DayOfWeek, Sales, n, sum(n) OVER (PARTITION BY DayOfWeek ORDER BY Sales) AS cum_n,
       sum(n) OVER (PARTITION BY DayOfWeek ORDER BY Sales) / sum(n) OVER (PARTITION BY DayOfWeek) AS ecdf
FROM c"""

PROMO_EFFECT_SIZE_BY_STORE_SQL = f"""WITH {TYPED_CTE},
v AS (SELECT Store, Promo, Sales FROM typed WHERE "Open" = 1 AND Sales IS NOT NULL),
g AS (SELECT Store,
             count(Sales) FILTER (WHERE Promo = 1) AS n1, count(Sales) FILTER (WHERE Promo = 0) AS n2,
             avg(Sales) FILTER (WHERE Promo = 1) AS mean1, avg(Sales) FILTER (WHERE Promo = 0) AS mean2,
             var_samp(Sales) FILTER (WHERE Promo = 1) AS v1, var_samp(Sales) FILTER (WHERE Promo = 0) AS v2
      FROM v GROUP BY Store)
SELECT Store, n1, n2, mean1, mean2,
       (mean1 - mean2) / nullif(sqrt((n1 * v1 + n2 * v2) / nullif(n1 + n2, 0)), 0) AS d,
       (mean1 - mean2) / nullif(sqrt(((n1 - 1) * v1 + (n2 - 1) * v2) / nullif(n1 + n2 - 2, 0)), 0) AS d_textbook
FROM g"""
