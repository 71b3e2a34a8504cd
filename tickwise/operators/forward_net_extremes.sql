-- uses: bars
-- Worst and best net return over the 20 rows starting at each distinct stored event.
WITH s AS (
    SELECT symbol, date, adj_close AS p,
           min(adj_close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS lo,
           max(adj_close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS hi
    FROM bars
), e AS (SELECT DISTINCT date, symbol, event FROM stored_events)
SELECT e.date, e.symbol, e.event,
       CASE WHEN p <> 0 THEN lo / p - 1 END AS min_net_20,
       CASE WHEN p <> 0 THEN hi / p - 1 END AS max_net_20
FROM e JOIN s ON e.symbol = s.symbol AND e.date = s.date
