-- One bar per (symbol, date): the latest fetch wins (ties to the larger load_id),
-- exact repeats count once and keys whose winning download disagrees with itself drop out.
WITH resolved AS (
  SELECT f.load_id, f.fetched_at, f.date,
         CASE WHEN NOT (isfinite(f.low) OR isinf(f.low)) THEN NULL ELSE f.low END AS low,
         CASE WHEN NOT (isfinite(f.open) OR isinf(f.open)) THEN NULL ELSE f.open END AS open,
         CASE WHEN NOT (isfinite(f.high) OR isinf(f.high)) THEN NULL ELSE f.high END AS high,
         CASE WHEN NOT (isfinite(f.close) OR isinf(f.close)) THEN NULL ELSE f.close END AS close,
         CASE WHEN NOT (isfinite(f.volume) OR isinf(f.volume)) THEN NULL ELSE f.volume END AS volume,
         CASE WHEN NOT (isfinite(f.adj_close) OR isinf(f.adj_close)) THEN NULL ELSE f.adj_close END AS adj_close,
         CASE WHEN NOT (isfinite(f.split_coefficient) OR isinf(f.split_coefficient)) THEN NULL ELSE f.split_coefficient END AS split_coefficient,
         CASE WHEN NOT (isfinite(f.dividend_amount) OR isinf(f.dividend_amount)) THEN NULL ELSE f.dividend_amount END AS dividend_amount,
         coalesce(m.symbol, f.symbol) AS symbol
  FROM feed_bars f LEFT JOIN load_manifest m ON f.load_id = m.load_id
), dedup AS (
  SELECT DISTINCT * FROM resolved WHERE symbol IS NOT NULL AND date IS NOT NULL
), ranked AS (
  SELECT *, rank() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, load_id DESC) AS rk
  FROM dedup
), winners AS (
  SELECT *, count(*) OVER (PARTITION BY symbol, date) AS n FROM ranked WHERE rk = 1
)
SELECT date, symbol, low, open, high, close, volume, adj_close, split_coefficient, dividend_amount, load_id, fetched_at
FROM winners WHERE n = 1
