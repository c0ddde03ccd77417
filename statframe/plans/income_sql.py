"""DuckDB SQL stating what the income jobs return, over ``income_by_gender``."""

from __future__ import annotations

_T = "regexp_replace(income, '^\\s+|\\s+$', '', 'g')"
INCOME_NUMBER = (
    f"CASE WHEN regexp_full_match({_T}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({_T} AS DOUBLE) END"
)

INCOME_TABLE_READ_SQL = f"SELECT {INCOME_NUMBER} AS income, Male, Female FROM income_by_gender"

INCOME_VALUE_RANGE_SQL = f"""SELECT count(x) AS n, min(x) AS min, max(x) AS max
FROM (SELECT {INCOME_NUMBER} AS x FROM income_by_gender)"""

_BUCKETED = f"""v AS (SELECT {INCOME_NUMBER} AS income, Male, Female FROM income_by_gender),
k AS (SELECT * FROM v WHERE income IS NOT NULL),
s AS (SELECT min(income) AS lo, max(income) AS hi FROM k),
b AS (SELECT k.*, CASE WHEN hi = lo THEN 0 ELSE
        (CASE WHEN income >= lo + (1 * (hi - lo)) / 6 THEN 1 ELSE 0 END)
      + (CASE WHEN income >= lo + (2 * (hi - lo)) / 6 THEN 1 ELSE 0 END)
      + (CASE WHEN income >= lo + (3 * (hi - lo)) / 6 THEN 1 ELSE 0 END)
      + (CASE WHEN income >= lo + (4 * (hi - lo)) / 6 THEN 1 ELSE 0 END)
      + (CASE WHEN income >= lo + (5 * (hi - lo)) / 6 THEN 1 ELSE 0 END) END::DOUBLE AS bucketedIncome
      FROM k, s)"""

INCOME_BUCKETIZE_SQL = f"WITH {_BUCKETED} SELECT income, Male, Female, bucketedIncome FROM b"

INCOME_GENDER_CONTINGENCY_SQL = f"""WITH {_BUCKETED}
SELECT bucketedIncome AS bucket, 'Male' AS gender, coalesce(sum(Male), 0)::BIGINT AS observed FROM b GROUP BY 1
UNION ALL
SELECT bucketedIncome, 'Female', coalesce(sum(Female), 0)::BIGINT FROM b GROUP BY 1"""
