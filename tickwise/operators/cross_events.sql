-- uses: bars, analytics
-- Regime changes of sma_50 < sma_200 within each symbol.
WITH f AS (
    SELECT date, symbol, CASE WHEN sma_50 < sma_200 THEN 1 ELSE 0 END AS flag FROM analytics
), p AS (
    SELECT *, lag(flag) OVER (PARTITION BY symbol ORDER BY date) AS prior FROM f
)
SELECT date, symbol, CASE WHEN prior = 0 THEN 'death_cross' ELSE 'golden_cross' END AS event
FROM p WHERE prior IS NOT NULL AND flag <> prior
