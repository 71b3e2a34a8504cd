-- uses: bars
-- Cross detection over four average pairs, with mean 20-row gross returns per kind.
WITH s AS (
    SELECT symbol, date, adj_close,
           row_number() OVER (PARTITION BY symbol ORDER BY date) AS rn,
           avg(adj_close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) AS m20,
           avg(adj_close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 50 PRECEDING AND CURRENT ROW) AS m50,
           avg(adj_close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 100 PRECEDING AND CURRENT ROW) AS m100,
           avg(adj_close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 200 PRECEDING AND CURRENT ROW) AS m200,
           lead(adj_close, 20) OVER (PARTITION BY symbol ORDER BY date) AS l20
    FROM bars
), m AS (
    SELECT symbol, date, adj_close, l20,
           CASE WHEN rn > 20 THEN m20 END AS a20, CASE WHEN rn > 50 THEN m50 END AS a50,
           CASE WHEN rn > 100 THEN m100 END AS a100, CASE WHEN rn > 200 THEN m200 END AS a200
    FROM s
), p AS (
    SELECT * FROM (VALUES (20, 50), (20, 200), (50, 100), (50, 200)) v(fast, slow)
), f AS (
    SELECT p.fast, p.slow, m.symbol, m.date,
           CASE WHEN m.adj_close <> 0 THEN m.l20 / m.adj_close END AS r20,
           CASE WHEN (CASE p.fast WHEN 20 THEN a20 WHEN 50 THEN a50 END)
                   < (CASE p.slow WHEN 50 THEN a50 WHEN 100 THEN a100 WHEN 200 THEN a200 END)
                THEN 1 ELSE 0 END AS flag
    FROM m, p
), e AS (
    SELECT *, lag(flag) OVER (PARTITION BY fast, slow, symbol ORDER BY date) AS prior FROM f
)
SELECT CAST(fast AS INTEGER) AS fast, CAST(slow AS INTEGER) AS slow,
       count(*) FILTER (WHERE prior = 1 AND flag = 0) AS n_golden,
       count(*) FILTER (WHERE prior = 0 AND flag = 1) AS n_death,
       avg(r20) FILTER (WHERE prior = 1 AND flag = 0) AS mean_golden_20,
       avg(r20) FILTER (WHERE prior = 0 AND flag = 1) AS mean_death_20
FROM e GROUP BY fast, slow
