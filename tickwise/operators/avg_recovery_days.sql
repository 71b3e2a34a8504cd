-- uses: bars, analytics, crosses
-- Mean days from each death cross (2010 on) to the symbol's next cross.
WITH c AS (
    SELECT *, lead(date) OVER (PARTITION BY symbol ORDER BY date) AS nxt
    FROM crosses WHERE year(date) >= 2010
)
SELECT symbol,
       count(CASE WHEN event = 'death_cross' AND nxt IS NOT NULL THEN 1 END) AS n_pairs,
       avg(CASE WHEN event = 'death_cross' THEN date_diff('day', date, nxt) END) AS avg_days
FROM c GROUP BY symbol
