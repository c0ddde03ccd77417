"""DuckDB SQL stating what the share price jobs return, over ``quotes``."""

from __future__ import annotations

TICKER_CORRELATION_MATRIX_SQL = """WITH q AS (
  SELECT Ticker, "Date", AdjClose FROM quotes WHERE AdjClose IS NOT NULL AND NOT isnan(AdjClose)
  QUALIFY row_number() OVER (PARTITION BY Ticker, "Date") = 1)
SELECT a.Ticker AS ticker_a, b.Ticker AS ticker_b, count(*) AS pairs,
       covar_pop(a.AdjClose, b.AdjClose) / nullif(stddev_pop(a.AdjClose) * stddev_pop(b.AdjClose), 0) AS pearson
FROM q a JOIN q b ON a."Date" = b."Date" AND a.Ticker < b.Ticker
GROUP BY a.Ticker, b.Ticker HAVING count(*) >= 2"""
