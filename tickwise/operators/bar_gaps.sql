-- uses: bars
-- Consecutive bars with trading days missing between them.
WITH p AS (
    SELECT symbol, lag(date) OVER (PARTITION BY symbol ORDER BY date) AS prev_date, date FROM bars
), d AS (
    SELECT p.symbol, p.prev_date, p.date,
           (SELECT count(*) FROM generate_series(p.prev_date + 1, p.date - 1, INTERVAL 1 DAY) g(x)
            WHERE dayofweek(x) NOT IN (0, 6)
              AND NOT ((month(x) = 1 AND day(x) = 1) OR (month(x) = 7 AND day(x) = 4)
                       OR (month(x) = 12 AND day(x) IN (25, 26)))) AS missing_days
    FROM p WHERE p.prev_date IS NOT NULL AND date_diff('day', p.prev_date, p.date) > 1
)
SELECT symbol, prev_date, date, CAST(missing_days AS INTEGER) AS missing_days FROM d WHERE missing_days > 0
