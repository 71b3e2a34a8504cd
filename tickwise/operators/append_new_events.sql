-- uses: bars, analytics, crosses
-- Today's crosses whose (symbol, date) is not stored yet.
SELECT c.date, c.symbol, c.event FROM crosses c
WHERE NOT EXISTS (SELECT 1 FROM stored_events e WHERE e.symbol = c.symbol AND e.date = c.date)
