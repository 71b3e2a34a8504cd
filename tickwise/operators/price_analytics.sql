-- uses: bars
-- The 40-column statistics table: a frame named n spans n + 1 rows.
WITH s AS (
    SELECT date, adj_close, symbol,
           row_number() OVER (PARTITION BY symbol ORDER BY date) AS rn,
           lag(adj_close, 1) OVER (PARTITION BY symbol ORDER BY date) AS adj_close_lag_1,
           lag(adj_close, 5) OVER (PARTITION BY symbol ORDER BY date) AS adj_close_lag_5,
           lag(adj_close, 10) OVER (PARTITION BY symbol ORDER BY date) AS adj_close_lag_10,
           lag(adj_close, 20) OVER (PARTITION BY symbol ORDER BY date) AS adj_close_lag_20,
           lead(adj_close, 1) OVER (PARTITION BY symbol ORDER BY date) AS adj_close_lead_1,
           lead(adj_close, 5) OVER (PARTITION BY symbol ORDER BY date) AS adj_close_lead_5,
           lead(adj_close, 10) OVER (PARTITION BY symbol ORDER BY date) AS adj_close_lead_10,
           lead(adj_close, 20) OVER (PARTITION BY symbol ORDER BY date) AS adj_close_lead_20,
           min(adj_close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) AS min_lag_20,
           max(adj_close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) AS max_lag_20,
           avg(adj_close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) AS mean_lag_20,
           stddev_samp(adj_close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) AS std_lag_20,
           min(adj_close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 50 PRECEDING AND CURRENT ROW) AS min_lag_50,
           max(adj_close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 50 PRECEDING AND CURRENT ROW) AS max_lag_50,
           avg(adj_close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 50 PRECEDING AND CURRENT ROW) AS mean_lag_50,
           stddev_samp(adj_close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 50 PRECEDING AND CURRENT ROW) AS std_lag_50,
           min(adj_close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 200 PRECEDING AND CURRENT ROW) AS min_lag_200,
           max(adj_close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 200 PRECEDING AND CURRENT ROW) AS max_lag_200,
           avg(adj_close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 200 PRECEDING AND CURRENT ROW) AS mean_lag_200,
           stddev_samp(adj_close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 200 PRECEDING AND CURRENT ROW) AS std_lag_200,
           min(adj_close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN CURRENT ROW AND 20 FOLLOWING) AS min_lead_20,
           max(adj_close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN CURRENT ROW AND 20 FOLLOWING) AS max_lead_20,
           avg(adj_close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN CURRENT ROW AND 20 FOLLOWING) AS mean_lead_20,
           stddev_samp(adj_close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN CURRENT ROW AND 20 FOLLOWING) AS std_lead_20,
           min(adj_close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN CURRENT ROW AND 50 FOLLOWING) AS min_lead_50,
           max(adj_close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN CURRENT ROW AND 50 FOLLOWING) AS max_lead_50,
           avg(adj_close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN CURRENT ROW AND 50 FOLLOWING) AS mean_lead_50,
           stddev_samp(adj_close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN CURRENT ROW AND 50 FOLLOWING) AS std_lead_50,
           min(adj_close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN CURRENT ROW AND 200 FOLLOWING) AS min_lead_200,
           max(adj_close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN CURRENT ROW AND 200 FOLLOWING) AS max_lead_200,
           avg(adj_close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN CURRENT ROW AND 200 FOLLOWING) AS mean_lead_200,
           stddev_samp(adj_close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN CURRENT ROW AND 200 FOLLOWING) AS std_lead_200
    FROM bars
)
SELECT date, adj_close, symbol,
       CASE WHEN rn > 20 THEN mean_lag_20 END AS sma_20,
       CASE WHEN rn > 20 THEN std_lag_20 END AS std_20,
       CASE WHEN rn > 50 THEN mean_lag_50 END AS sma_50,
       CASE WHEN rn > 200 THEN mean_lag_200 END AS sma_200,
       (adj_close - mean_lag_20) / 2 * std_lag_20 AS bb_perc_20,
       adj_close_lag_1, adj_close_lag_5, adj_close_lag_10, adj_close_lag_20,
       adj_close_lead_1, adj_close_lead_5, adj_close_lead_10, adj_close_lead_20,
       min_lag_20, max_lag_20, mean_lag_20, std_lag_20, min_lag_50, max_lag_50, mean_lag_50, std_lag_50, min_lag_200, max_lag_200, mean_lag_200, std_lag_200, min_lead_20, max_lead_20, mean_lead_20, std_lead_20, min_lead_50, max_lead_50, mean_lead_50, std_lead_50, min_lead_200, max_lead_200, mean_lead_200, std_lead_200
FROM s
