-- uses: bars
-- Staged CSV files read back: the stored columns of every bar.
SELECT date, symbol, low, open, high, close, volume, adj_close, split_coefficient, dividend_amount FROM bars
