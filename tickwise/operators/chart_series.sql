-- uses: bars, analytics
-- QMKT's chart rows from 2010 on, oldest first.
WITH first_event AS (
    SELECT symbol, date, arg_min(event, (recorded_at, event)) AS event
    FROM stored_events WHERE symbol IS NOT NULL GROUP BY symbol, date
)
SELECT a.date, a.adj_close, a.sma_20, a.sma_50, a.sma_200,
       CASE WHEN a.sma_20 <> 0 THEN a.std_20 / a.sma_20 END AS norm_vol_20,
       f.event,
       CASE f.event WHEN 'golden_cross' THEN 'green' WHEN 'death_cross' THEN 'red' END AS marker
FROM analytics a LEFT JOIN first_event f ON a.symbol = f.symbol AND a.date = f.date
WHERE a.symbol = 'QMKT' AND year(a.date) >= 2010
ORDER BY a.date
