-- uses: bars
-- Each symbol's newest bar with its previous adjusted close and one-row return.
WITH s AS (
    SELECT symbol, date, close, adj_close, volume, fetched_at,
           lag(adj_close) OVER (PARTITION BY symbol ORDER BY date) AS prev_adj_close,
           row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rk
    FROM bars
)
SELECT symbol, date, close, adj_close, volume, fetched_at, prev_adj_close,
       CASE WHEN prev_adj_close <> 0 THEN adj_close / prev_adj_close END AS day_return
FROM s WHERE rk = 1
