-- uses: bars, analytics, crosses
-- Golden and death crosses per date.
SELECT date, count(*) FILTER (WHERE event = 'golden_cross') AS n_golden,
       count(*) FILTER (WHERE event = 'death_cross') AS n_death
FROM crosses GROUP BY date
