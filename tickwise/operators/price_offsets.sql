-- uses: bars
-- Prices 1, 5, 10 and 20 rows before and after each bar of its symbol.
SELECT date, symbol, adj_close,
         lag(adj_close, 1) OVER (PARTITION BY symbol ORDER BY date) AS adj_close_lag_1,
         lag(adj_close, 5) OVER (PARTITION BY symbol ORDER BY date) AS adj_close_lag_5,
         lag(adj_close, 10) OVER (PARTITION BY symbol ORDER BY date) AS adj_close_lag_10,
         lag(adj_close, 20) OVER (PARTITION BY symbol ORDER BY date) AS adj_close_lag_20,
         lead(adj_close, 1) OVER (PARTITION BY symbol ORDER BY date) AS adj_close_lead_1,
         lead(adj_close, 5) OVER (PARTITION BY symbol ORDER BY date) AS adj_close_lead_5,
         lead(adj_close, 10) OVER (PARTITION BY symbol ORDER BY date) AS adj_close_lead_10,
         lead(adj_close, 20) OVER (PARTITION BY symbol ORDER BY date) AS adj_close_lead_20
FROM bars
