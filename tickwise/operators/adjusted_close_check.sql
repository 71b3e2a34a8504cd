-- uses: bars
-- Adjusted close rebuilt from closes, dividends and splits of later bars.
WITH f AS (
    SELECT symbol, date, close, adj_close, split_coefficient, dividend_amount,
           lag(close) OVER (PARTITION BY symbol ORDER BY date) AS c
    FROM bars
), g AS (
    SELECT symbol, date, close, adj_close,
           CASE WHEN coalesce(split_coefficient, 1) = 0 THEN NULL
                ELSE (CASE WHEN c IS NULL OR c <= 0 THEN 1 ELSE 1 - coalesce(dividend_amount, 0) / c END)
                     / coalesce(split_coefficient, 1) END AS factor
    FROM f
), h AS (
    SELECT symbol, date, close, adj_close,
           product(factor) OVER later AS prod,
           count(*) FILTER (WHERE factor IS NULL) OVER later AS n_null
    FROM g
    WINDOW later AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
), o AS (
    SELECT symbol, date, adj_close,
           CASE WHEN coalesce(n_null, 0) = 0 THEN close * coalesce(prod, 1) END AS own_adj_close
    FROM h
)
SELECT symbol, date, adj_close, own_adj_close,
       CASE WHEN own_adj_close <> 0 THEN adj_close / own_adj_close - 1 END AS rel_diff
FROM o
