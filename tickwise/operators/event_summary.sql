-- uses: bars, analytics, study
-- Events since 2010 per symbol and mean days from a death cross to the next row.
WITH r AS (
    SELECT symbol, date, event,
           lead(date) OVER (PARTITION BY symbol ORDER BY date, CASE WHEN event = 'death_cross' THEN 0 ELSE 1 END) AS nxt
    FROM study WHERE year(date) >= 2010
), g AS (
    SELECT symbol, count(*) AS n_events,
           avg(CASE WHEN event = 'death_cross' THEN date_diff('day', date, nxt) END) AS m
    FROM r GROUP BY symbol
)
SELECT symbol, n_events,
       CAST(floor(CAST(CAST(m AS VARCHAR) AS DECIMAL(38, 12)) * 100 + 0.5) / 100 AS DOUBLE) AS avg_recovery_days
FROM g
