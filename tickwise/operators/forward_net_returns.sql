-- uses: bars
-- Net returns k rows after each distinct stored event.
WITH s AS (
    SELECT symbol, date, adj_close AS p,
           lead(adj_close, 1) OVER w AS l1, lead(adj_close, 5) OVER w AS l5,
           lead(adj_close, 10) OVER w AS l10, lead(adj_close, 20) OVER w AS l20
    FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY date)
), e AS (SELECT DISTINCT date, symbol, event FROM stored_events)
SELECT e.date, e.symbol, e.event,
       CASE WHEN p <> 0 THEN l1 / p - 1 END AS net_return_1,
       CASE WHEN p <> 0 THEN l5 / p - 1 END AS net_return_5,
       CASE WHEN p <> 0 THEN l10 / p - 1 END AS net_return_10,
       CASE WHEN p <> 0 THEN l20 / p - 1 END AS net_return_20
FROM e JOIN s ON e.symbol = s.symbol AND e.date = s.date
