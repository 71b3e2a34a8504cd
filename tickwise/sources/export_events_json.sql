-- uses: bars, analytics, study
-- The exported event study rows from 2010 on.
SELECT * FROM study WHERE year(date) >= 2010
