-- uses: bars
-- Each symbol's dates and prices as aligned, date-ordered lists.
SELECT symbol, list(date ORDER BY date) AS dates, list(adj_close ORDER BY date) AS prices
FROM bars GROUP BY symbol
