-- uses: bars
-- Bars with a split or a cash dividend.
SELECT symbol, date, split_coefficient, dividend_amount FROM bars
WHERE (split_coefficient IS NOT NULL AND split_coefficient <> 1)
   OR (dividend_amount IS NOT NULL AND dividend_amount > 0)
