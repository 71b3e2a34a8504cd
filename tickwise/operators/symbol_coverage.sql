-- uses: bars
-- Span and size of each symbol's bar history.
SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(*) AS n_bars,
       count(*) - count(adj_close) AS n_null_adj_close, count(*) >= 201 AS has_sma_200
FROM bars GROUP BY symbol
