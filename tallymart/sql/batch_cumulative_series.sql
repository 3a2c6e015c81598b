WITH
@include landing,
@include view,
@include requests,
daily AS (
    SELECT r.request_id, r.lo, r.hi, v.date,
           sum(v.confirmed_cases) AS c, sum(v.recovered_cases) AS rc, sum(v.death_cases) AS d
    FROM req r JOIN cases_view v ON r.scope IS NULL OR v.country_region = r.scope
    GROUP BY r.request_id, r.lo, r.hi, v.date
),
running AS (
    SELECT request_id, lo, hi, date,
           CAST(sum(c) OVER w AS BIGINT) AS confirmed_acu,
           CAST(sum(d) OVER w AS BIGINT) AS deaths_acu,
           CAST(sum(rc) OVER w AS BIGINT) AS recovered_acu
    FROM daily
    WINDOW w AS (PARTITION BY request_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT request_id, date, variable, value
FROM (SELECT * FROM running WHERE date BETWEEN lo AND hi)
     UNPIVOT (value FOR variable IN (confirmed_acu, deaths_acu, recovered_acu))
