-- uses: bars, analytics, crosses
-- Keys where the first stored event and today's cross disagree.
WITH s AS (
    SELECT symbol, date, arg_min(event, (recorded_at, event)) AS stored_event
    FROM stored_events WHERE symbol IS NOT NULL GROUP BY symbol, date
)
SELECT coalesce(s.symbol, c.symbol) AS symbol, coalesce(s.date, c.date) AS date,
       s.stored_event, c.event AS live_event
FROM s FULL OUTER JOIN crosses c ON s.symbol = c.symbol AND s.date = c.date
WHERE s.stored_event IS DISTINCT FROM c.event
