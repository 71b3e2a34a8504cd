-- Keys whose adjusted close takes two or more values across staged rows.
WITH r AS (
    SELECT f.load_id, f.fetched_at, f.date,
           CASE WHEN NOT (isfinite(f.adj_close) OR isinf(f.adj_close)) THEN NULL ELSE f.adj_close END AS adj_close,
           coalesce(m.symbol, f.symbol) AS symbol
    FROM feed_bars f LEFT JOIN load_manifest m ON f.load_id = m.load_id
)
SELECT symbol, date, count(DISTINCT load_id) AS n_downloads, count(DISTINCT adj_close) AS n_values,
       min(adj_close) AS min_adj_close, max(adj_close) AS max_adj_close,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM r WHERE symbol IS NOT NULL AND date IS NOT NULL
GROUP BY symbol, date HAVING count(DISTINCT adj_close) >= 2
