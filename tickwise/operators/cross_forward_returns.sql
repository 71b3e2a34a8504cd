-- uses: bars, analytics, crosses
-- Each cross with its gross forward returns.
SELECT c.date, c.symbol, c.event, a.adj_close,
       CASE WHEN a.adj_close <> 0 THEN a.adj_close_lead_1 / a.adj_close END AS return_lead_1,
       CASE WHEN a.adj_close <> 0 THEN a.adj_close_lead_5 / a.adj_close END AS return_lead_5,
       CASE WHEN a.adj_close <> 0 THEN a.adj_close_lead_10 / a.adj_close END AS return_lead_10,
       CASE WHEN a.adj_close <> 0 THEN a.adj_close_lead_20 / a.adj_close END AS return_lead_20
FROM crosses c JOIN analytics a ON c.symbol = a.symbol AND c.date = a.date
