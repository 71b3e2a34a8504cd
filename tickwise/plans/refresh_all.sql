-- The stored events after a full refresh over staged rows and decoded payloads.
WITH p AS (
    SELECT load_id, symbol, fetched_at, payload FROM feed_payloads
    WHERE symbol IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
), k AS (
    SELECT load_id, symbol, fetched_at, payload, unnest(json_keys(payload)) AS day FROM p
), d AS (
    SELECT *, json_extract(payload, '$."' || day || '"') AS v FROM k
    WHERE regexp_full_match(day, '\d{4}-\d{2}-\d{2}')
),
decoded AS (
SELECT CAST(day AS DATE) AS date, symbol,
       TRY_CAST(json_extract_string(v, '$."3. low"') AS DOUBLE) AS low,
       TRY_CAST(json_extract_string(v, '$."1. open"') AS DOUBLE) AS open,
       TRY_CAST(json_extract_string(v, '$."2. high"') AS DOUBLE) AS high,
       TRY_CAST(json_extract_string(v, '$."4. close"') AS DOUBLE) AS close,
       TRY_CAST(json_extract_string(v, '$."6. volume"') AS DOUBLE) AS volume,
       TRY_CAST(json_extract_string(v, '$."5. adjusted close"') AS DOUBLE) AS adj_close,
       TRY_CAST(json_extract_string(v, '$."8. split coefficient"') AS DOUBLE) AS split_coefficient,
       TRY_CAST(json_extract_string(v, '$."7. dividend amount"') AS DOUBLE) AS dividend_amount,
       load_id, fetched_at
FROM d
),
staged AS (
    SELECT load_id, fetched_at, date, low, open, high, close, volume, adj_close,
           split_coefficient, dividend_amount, symbol FROM feed_bars
    UNION ALL
    SELECT load_id, fetched_at, date, low, open, high, close, volume, adj_close,
           split_coefficient, dividend_amount, symbol FROM decoded
),
resolved AS (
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
  FROM staged f LEFT JOIN load_manifest m ON f.load_id = m.load_id
), dedup AS (
  SELECT DISTINCT * FROM resolved WHERE symbol IS NOT NULL AND date IS NOT NULL
), ranked AS (
  SELECT *, rank() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, load_id DESC) AS rk
  FROM dedup
), winners AS (
  SELECT *, count(*) OVER (PARTITION BY symbol, date) AS n FROM ranked WHERE rk = 1
),
bars AS (
SELECT date, symbol, low, open, high, close, volume, adj_close, split_coefficient, dividend_amount, load_id, fetched_at
FROM winners WHERE n = 1
),
s AS (
    SELECT symbol, date,
           row_number() OVER (PARTITION BY symbol ORDER BY date) AS rn,
           avg(adj_close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 50 PRECEDING AND CURRENT ROW) AS m50,
           avg(adj_close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 200 PRECEDING AND CURRENT ROW) AS m200
    FROM bars
),
flags AS (
    SELECT symbol, date,
           CASE WHEN (CASE WHEN rn > 50 THEN m50 END) < (CASE WHEN rn > 200 THEN m200 END) THEN 1 ELSE 0 END AS flag
    FROM s
),
changes AS (
    SELECT *, lag(flag) OVER (PARTITION BY symbol ORDER BY date) AS prior FROM flags
),
crosses AS (
    SELECT date, symbol, CASE WHEN prior = 0 THEN 'death_cross' ELSE 'golden_cross' END AS event
    FROM changes WHERE prior IS NOT NULL AND flag <> prior
)
SELECT date, symbol, event FROM stored_events
UNION ALL
SELECT date, symbol, event FROM crosses c
WHERE NOT EXISTS (SELECT 1 FROM stored_events e WHERE e.symbol = c.symbol AND e.date = c.date)
