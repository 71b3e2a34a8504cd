-- uses: bars, analytics, study
-- The study rows of QMKT from 2010 on.
SELECT * FROM study WHERE symbol = 'QMKT' AND year(date) >= 2010
