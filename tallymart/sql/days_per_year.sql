WITH
@include landing,
days AS (
    SELECT CAST(d AS DATE) AS date
    FROM (SELECT min(date) AS lo, max(date) AS hi FROM landing), range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
)
SELECT CAST(year(date) AS INT) AS year, CAST(count(DISTINCT date) AS BIGINT) AS n_days FROM days GROUP BY ALL
