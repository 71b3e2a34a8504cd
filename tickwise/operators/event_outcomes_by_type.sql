-- uses: bars, analytics, crosses
-- Per event kind: counts, mean gross returns and share of rises after 20 rows.
WITH r AS (
    SELECT c.event,
           CASE WHEN a.adj_close <> 0 THEN a.adj_close_lead_5 / a.adj_close END AS r5,
           CASE WHEN a.adj_close <> 0 THEN a.adj_close_lead_20 / a.adj_close END AS r20
    FROM crosses c JOIN analytics a ON c.symbol = a.symbol AND c.date = a.date
)
SELECT event, count(*) AS n_events, count(r20) AS n_with_20, avg(r5) AS mean_return_lead_5,
       avg(r20) AS mean_return_lead_20,
       CASE WHEN count(r20) > 0 THEN count(*) FILTER (WHERE r20 > 1) / count(r20) END AS share_up_20
FROM r GROUP BY event
