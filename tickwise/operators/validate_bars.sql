-- Distinct staged rows breaking a rule, with the first rule broken.
WITH d AS (SELECT DISTINCT * FROM feed_bars),
c AS (
    SELECT d.*, m.symbol AS logged, count(*) OVER (PARTITION BY d.load_id, d.date) AS n
    FROM d LEFT JOIN load_manifest m ON d.load_id = m.load_id
), r AS (
    SELECT load_id, symbol, date,
           CASE WHEN symbol IS NULL THEN 'null_symbol'
                WHEN logged IS NOT NULL AND logged <> symbol THEN 'symbol_mismatch'
                WHEN date IS NULL THEN 'null_date'
                WHEN dayofweek(date) IN (0, 6) OR (month(date) = 1 AND day(date) = 1)
                     OR (month(date) = 7 AND day(date) = 4) OR (month(date) = 12 AND day(date) IN (25, 26))
                     THEN 'closed_day'
                WHEN n > 1 THEN 'conflicting_duplicate'
                WHEN adj_close IS NULL OR NOT (isfinite(adj_close) OR isinf(adj_close)) OR close IS NULL OR NOT (isfinite(close) OR isinf(close)) THEN 'missing_price'
                WHEN adj_close <= 0 OR close <= 0 THEN 'non_positive_price'
                WHEN high < low THEN 'high_below_low'
           END AS reason
    FROM c
)
SELECT * FROM r WHERE reason IS NOT NULL
