WITH
@include landing,
@include view,
daily AS (
    SELECT date, sum(confirmed_cases) AS c, sum(recovered_cases) AS r, sum(death_cases) AS d
    FROM cases_view GROUP BY date
),
running AS (
    SELECT date,
           CAST(sum(c) OVER w AS BIGINT) AS confirmed_acu,
           CAST(sum(d) OVER w AS BIGINT) AS deaths_acu,
           CAST(sum(r) OVER w AS BIGINT) AS recovered_acu
    FROM daily
    WINDOW w AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT date, variable, value
FROM running UNPIVOT (value FOR variable IN (confirmed_acu, deaths_acu, recovered_acu))
WHERE date BETWEEN DATE '2021-01-01' AND DATE '2021-06-30'
