-- uses: bars, analytics, crosses
-- QMKT's crosses, newest first.
SELECT * FROM crosses WHERE symbol = 'QMKT' ORDER BY date DESC
