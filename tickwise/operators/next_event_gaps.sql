-- uses: bars, analytics, crosses
-- Each cross with the date of the symbol's next cross.
SELECT date, symbol, event, nxt AS next_date, CAST(date_diff('day', date, nxt) AS INTEGER) AS days_to_next
FROM (SELECT *, lead(date) OVER (PARTITION BY symbol ORDER BY date) AS nxt FROM crosses)
