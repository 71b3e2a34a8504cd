-- uses: bars, analytics, study
-- Studied events since 2010 per watchlist row.
SELECT t.symbol, count(s.symbol) AS n_events
FROM tracked_symbols t LEFT JOIN study s ON s.symbol = t.symbol AND year(s.date) >= 2010
GROUP BY t.symbol
