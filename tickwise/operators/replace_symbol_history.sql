-- Rows of each symbol's newest complete full download, merged like bars.
WITH staged AS (
    SELECT load_id, max(fetched_at) AS fetched_at FROM feed_bars WHERE date IS NOT NULL GROUP BY load_id
), ranked AS (
    SELECT load_id, row_number() OVER (PARTITION BY m.symbol ORDER BY s.fetched_at DESC, load_id DESC) AS rk
    FROM load_manifest m JOIN staged s USING (load_id) WHERE output_size = 'full' AND status = 'ok'
), chosen AS (
    SELECT load_id FROM ranked WHERE rk = 1
), rows AS (
    SELECT DISTINCT f.date, m.symbol, f.load_id,
           CASE WHEN NOT (isfinite(f.low) OR isinf(f.low)) THEN NULL ELSE f.low END AS low,
           CASE WHEN NOT (isfinite(f.open) OR isinf(f.open)) THEN NULL ELSE f.open END AS open,
           CASE WHEN NOT (isfinite(f.high) OR isinf(f.high)) THEN NULL ELSE f.high END AS high,
           CASE WHEN NOT (isfinite(f.close) OR isinf(f.close)) THEN NULL ELSE f.close END AS close,
           CASE WHEN NOT (isfinite(f.volume) OR isinf(f.volume)) THEN NULL ELSE f.volume END AS volume,
           CASE WHEN NOT (isfinite(f.adj_close) OR isinf(f.adj_close)) THEN NULL ELSE f.adj_close END AS adj_close,
           CASE WHEN NOT (isfinite(f.split_coefficient) OR isinf(f.split_coefficient)) THEN NULL ELSE f.split_coefficient END AS split_coefficient,
           CASE WHEN NOT (isfinite(f.dividend_amount) OR isinf(f.dividend_amount)) THEN NULL ELSE f.dividend_amount END AS dividend_amount
    FROM feed_bars f JOIN chosen c ON f.load_id = c.load_id JOIN load_manifest m ON m.load_id = f.load_id
    WHERE f.date IS NOT NULL
), n AS (SELECT *, count(*) OVER (PARTITION BY symbol, date) AS k FROM rows)
SELECT date, symbol, low, open, high, close, volume, adj_close, split_coefficient, dividend_amount, load_id
FROM n WHERE k = 1
