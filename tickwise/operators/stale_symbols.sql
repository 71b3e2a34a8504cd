-- uses: bars
-- Active watchlist symbols with no bars or more than 7 days behind the newest bar.
WITH last AS (SELECT symbol, max(date) AS last_date FROM bars GROUP BY symbol),
     s AS (
         SELECT t.symbol, l.last_date,
                CAST(date_diff('day', l.last_date, (SELECT max(date) FROM bars)) AS INTEGER) AS days_behind
         FROM tracked_symbols t LEFT JOIN last l ON t.symbol = l.symbol
         WHERE t.removed_at IS NULL)
SELECT * FROM s WHERE last_date IS NULL OR days_behind > 7
