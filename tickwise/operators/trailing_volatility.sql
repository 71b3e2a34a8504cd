-- uses: bars, analytics
-- Masked 21-row deviation over the masked 21-row average.
SELECT symbol, date, CASE WHEN sma_20 <> 0 THEN std_20 / sma_20 END AS norm_vol_20
FROM analytics
