-- uses: bars
-- Each bar with the first stored event of its day and a marker colour.
WITH first_event AS (
    SELECT symbol, date, arg_min(event, (recorded_at, event)) AS event
    FROM stored_events WHERE symbol IS NOT NULL GROUP BY symbol, date
)
SELECT b.date, b.symbol, b.adj_close, f.event,
       CASE f.event WHEN 'golden_cross' THEN 'green' WHEN 'death_cross' THEN 'red' END AS marker
FROM bars b LEFT JOIN first_event f ON b.symbol = f.symbol AND b.date = f.date
