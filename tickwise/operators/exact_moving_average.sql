-- uses: bars
-- Mean of exactly 200 rows ending at each bar; null on the first 200 rows.
SELECT symbol, date, adj_close,
       CASE WHEN row_number() OVER (PARTITION BY symbol ORDER BY date) > 200
            THEN avg(adj_close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)
       END AS ma_200
FROM bars
