"""DuckDB SQL stating what the receipt jobs return, over the raw ``receipts``
table. Used to check the Spark jobs on sample data."""

from __future__ import annotations

# One row per receipt id, as (store, value) with usable values only.
UNIQUE_CTE = """r AS (SELECT * FROM receipts QUALIFY row_number() OVER (PARTITION BY id) = 1),
u AS (SELECT id, store, ts, "values" AS value FROM r WHERE "values" IS NOT NULL AND NOT isnan("values"))"""

_CUM = """c AS (SELECT store, value, count(*) AS n FROM u GROUP BY store, value),
cc AS (SELECT store, value, n, sum(n) OVER (PARTITION BY store ORDER BY value) AS cum_n,
              sum(n) OVER (PARTITION BY store) AS total FROM c)"""

RECEIPT_QUARTILES_BY_STORE_SQL = f"""WITH {UNIQUE_CTE}, {_CUM}
SELECT store, max(total) AS n,
       min(value) FILTER (WHERE cum_n >= 0.25 * total) AS q1,
       min(value) FILTER (WHERE cum_n >= 0.5 * total) AS median,
       min(value) FILTER (WHERE cum_n >= 0.75 * total) AS q3
FROM cc GROUP BY store"""

_FENCES = f"""{_CUM},
q AS (SELECT store, max(total) AS n,
             min(value) FILTER (WHERE cum_n >= 0.25 * total) AS q1,
             min(value) FILTER (WHERE cum_n >= 0.75 * total) AS q3 FROM cc GROUP BY store),
f AS (SELECT store, n, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)"""

RECEIPT_OUTLIER_ROWS_SQL = f"""WITH {UNIQUE_CTE}, {_FENCES}
SELECT u.id, u.store, u.ts, u.value, f.lower, f.upper
FROM u JOIN f ON u.store IS NOT DISTINCT FROM f.store
WHERE u.value < f.lower OR u.value > f.upper"""

RECEIPT_OUTLIER_REPORT_BY_STORE_SQL = f"""WITH {UNIQUE_CTE}, {_FENCES}
SELECT f.store, f.n, f.q1, f.q3, f.lower, f.upper,
       count(*) FILTER (WHERE u.value < f.lower OR u.value > f.upper) AS outliers
FROM f JOIN u ON u.store IS NOT DISTINCT FROM f.store
GROUP BY f.store, f.n, f.q1, f.q3, f.lower, f.upper"""

RECEIPT_HISTOGRAM_BY_STORE_SQL = f"""WITH {UNIQUE_CTE},
v AS (SELECT store, value AS x FROM u WHERE isfinite(value)),
s AS (SELECT store, min(x) AS lo, max(x) AS hi FROM v GROUP BY store),
b AS (SELECT v.store, CASE WHEN hi = lo THEN 0 ELSE least(floor((x - lo) / ((hi - lo) / 10.0)), 9) END::INTEGER AS bin
      FROM v JOIN s ON v.store IS NOT DISTINCT FROM s.store),
c AS (SELECT store, bin, count(*) AS count FROM b GROUP BY store, bin),
bins AS (SELECT store, lo, hi, unnest(generate_series(0, CASE WHEN hi = lo THEN 0 ELSE 9 END))::INTEGER AS bin FROM s)
SELECT bins.store, bins.bin, lo + bins.bin * ((hi - lo) / 10.0) AS start_point,
       CASE WHEN bins.bin = CASE WHEN hi = lo THEN 0 ELSE 9 END THEN hi
            ELSE lo + (bins.bin + 1) * ((hi - lo) / 10.0) END AS end_point,
       coalesce(c.count, 0) AS count
FROM bins LEFT JOIN c ON bins.store IS NOT DISTINCT FROM c.store AND bins.bin = c.bin"""

RECEIPT_ECDF_BY_STORE_SQL = f"""WITH {UNIQUE_CTE}, {_CUM}
SELECT store, value, n, cum_n, cum_n / total AS ecdf FROM cc"""

RECEIPT_TOP_VALUES_BY_STORE_SQL = f"""WITH {UNIQUE_CTE},
c AS (SELECT store, value, count(*) AS count FROM u GROUP BY store, value)
SELECT store, (row_number() OVER (PARTITION BY store ORDER BY count DESC, value ASC))::INTEGER AS rank,
       value, count FROM c
QUALIFY row_number() OVER (PARTITION BY store ORDER BY count DESC, value ASC) <= 5"""

RECEIPT_QUADRATIC_MEAN_BY_STORE_SQL = f"""WITH {UNIQUE_CTE}
SELECT r.store, count(u.value) AS n, sqrt(avg(u.value * u.value)) AS rms
FROM r LEFT JOIN u ON r.id = u.id GROUP BY r.store"""

RECEIPT_SHARE_BELOW_BY_STORE_SQL = f"""WITH {UNIQUE_CTE}
SELECT r.store, count(u.value) AS n, 30.0::DOUBLE AS "limit",
       avg(CASE WHEN u.value IS NULL THEN NULL WHEN u.value < 30.0 THEN 1.0 ELSE 0.0 END) AS share_below,
       avg(CASE WHEN u.value IS NULL THEN NULL WHEN u.value <= 30.0 THEN 1.0 ELSE 0.0 END) AS share_at_or_below
FROM r LEFT JOIN u ON r.id = u.id GROUP BY r.store"""

RECEIPT_SUMMARY_MANY_SQL = """WITH r AS (SELECT * FROM receipts QUALIFY row_number() OVER (PARTITION BY id) = 1)
""" + " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count(x) AS count, min(x) AS min, max(x) AS max, sum(x) AS sum,
       avg(x) AS mean, stddev_samp(x) AS stddev_samp, stddev_pop(x) AS stddev_pop,
       var_samp(x) AS var_samp, var_pop(x) AS var_pop
FROM (SELECT CASE WHEN "{c}" IS NOT NULL AND NOT isnan("{c}") THEN "{c}" END AS x FROM r)"""
    for c in ["values", "gross_values"]
)

RECEIPT_ZSCORE_BY_STORE_SQL = f"""WITH {UNIQUE_CTE},
m AS (SELECT store, avg(value) AS mean, stddev_samp(value) AS s FROM u GROUP BY store)
SELECT u.id, u.store, u.value, (u.value - m.mean) / nullif(m.s, 0) AS z
FROM u JOIN m ON u.store IS NOT DISTINCT FROM m.store"""

RECEIPT_SUMMARY_STREAM_SQL = f"""WITH {UNIQUE_CTE}
SELECT r.store, count(u.value) AS n, coalesce(sum(u.value), 0.0) AS total, avg(u.value) AS mean,
       min(u.value) AS min, max(u.value) AS max
FROM r LEFT JOIN u ON r.id = u.id GROUP BY r.store"""

RECEIPT_DAILY_TOTALS_STREAM_SQL = f"""WITH {UNIQUE_CTE}
SELECT r.store, r.ts::DATE AS day, count(*) AS receipts, count(u.value) AS n,
       coalesce(sum(u.value), 0.0) AS total
FROM r LEFT JOIN u ON r.id = u.id GROUP BY r.store, r.ts::DATE"""

RECEIPT_STORE_PAIR_CORRELATION_SQL = f"""WITH {UNIQUE_CTE},
d AS (SELECT store, ts::DATE AS day, sum(value) AS total FROM u WHERE store IS NOT NULL GROUP BY store, ts::DATE)
SELECT a.store AS store_a, b.store AS store_b, count(*) AS days,
       covar_pop(a.total, b.total) / nullif(stddev_pop(a.total) * stddev_pop(b.total), 0) AS pearson,
       covar_pop(a.total, b.total) AS cov_pop, covar_samp(a.total, b.total) AS cov_samp
FROM d a JOIN d b ON a.day = b.day AND a.store < b.store
GROUP BY a.store, b.store HAVING count(*) >= 2"""

RECEIPT_HOUR_PROFILE_BY_STORE_SQL = f"""WITH {UNIQUE_CTE},
h AS (SELECT r.store, hour(r.ts) AS hour, count(*) AS receipts, count(u.value) AS n,
             coalesce(sum(u.value), 0.0) AS total
      FROM r LEFT JOIN u ON r.id = u.id GROUP BY r.store, hour(r.ts))
SELECT store, hour, receipts, n, total,
       total / nullif(sum(total) OVER (PARTITION BY store), 0) AS share
FROM h"""
