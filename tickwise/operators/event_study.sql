-- uses: bars, analytics
-- Every stored event row joined to the live statistics of its bar.
SELECT e.date, e.symbol, e.event, a.adj_close,
       CASE WHEN a.adj_close_lag_1 <> 0 THEN a.adj_close / a.adj_close_lag_1 END AS return_lag_1,
       CASE WHEN a.adj_close_lag_5 <> 0 THEN a.adj_close / a.adj_close_lag_5 END AS return_lag_5,
       CASE WHEN a.adj_close_lag_10 <> 0 THEN a.adj_close / a.adj_close_lag_10 END AS return_lag_10,
       CASE WHEN a.adj_close_lag_20 <> 0 THEN a.adj_close / a.adj_close_lag_20 END AS return_lag_20,
       CASE WHEN a.adj_close <> 0 THEN a.adj_close_lead_1 / a.adj_close END AS return_lead_1,
       CASE WHEN a.adj_close <> 0 THEN a.adj_close_lead_5 / a.adj_close END AS return_lead_5,
       CASE WHEN a.adj_close <> 0 THEN a.adj_close_lead_10 / a.adj_close END AS return_lead_10,
       CASE WHEN a.adj_close <> 0 THEN a.adj_close_lead_20 / a.adj_close END AS return_lead_20,
       CASE WHEN a.adj_close <> 0 THEN a.min_lead_20 / a.adj_close END AS return_min_lead_20,
       CASE WHEN a.adj_close <> 0 THEN a.max_lead_20 / a.adj_close END AS return_max_lead_20,
       a.min_lead_20, a.max_lead_20, a.std_lead_20,
       CASE WHEN a.mean_lead_20 <> 0 THEN a.std_lead_20 / a.mean_lead_20 END AS norm_vol_lead_20,
       a.min_lead_50, a.max_lead_50, a.std_lead_50,
       CASE WHEN a.mean_lead_50 <> 0 THEN a.std_lead_50 / a.mean_lead_50 END AS norm_vol_lead_50
FROM stored_events e JOIN analytics a ON e.symbol = a.symbol AND e.date = a.date
