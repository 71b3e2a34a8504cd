-- uses: bars
-- Position of each distinct stored event in its symbol's series.
WITH s AS (
    SELECT symbol, date,
           CAST(row_number() OVER (PARTITION BY symbol ORDER BY date) AS INTEGER) AS bar_index,
           CAST(count(*) OVER (PARTITION BY symbol) AS INTEGER) AS n
    FROM bars
), e AS (SELECT DISTINCT date, symbol, event FROM stored_events)
SELECT e.date, e.symbol, e.event, bar_index, n - bar_index AS bars_after
FROM e JOIN s ON e.symbol = s.symbol AND e.date = s.date
