-- uses: bars, analytics
-- QMKT's eight-column history from 2010 on.
SELECT date, adj_close, symbol, sma_20, std_20, sma_50, sma_200, bb_perc_20
FROM analytics WHERE symbol = 'QMKT' AND year(date) >= 2010
