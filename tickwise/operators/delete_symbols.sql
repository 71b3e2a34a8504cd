-- uses: bars
-- Bars of all symbols except those taken off the watchlist.
SELECT date, symbol, low, open, high, close, volume, adj_close, split_coefficient, dividend_amount
FROM bars WHERE symbol NOT IN (SELECT symbol FROM tracked_symbols WHERE removed_at IS NOT NULL AND symbol IS NOT NULL)
