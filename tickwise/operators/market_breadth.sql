-- uses: bars, analytics
-- Per date: symbols with both averages and how many have the fast one below.
SELECT date, count(*) AS n_symbols, count(*) FILTER (WHERE sma_50 < sma_200) AS n_below,
       count(*) FILTER (WHERE sma_50 < sma_200) / count(*) AS share_below
FROM analytics WHERE sma_50 IS NOT NULL AND sma_200 IS NOT NULL GROUP BY date
