WITH
@include landing,
@include view,
totals AS (
    SELECT country_region,
           CAST(sum(confirmed_cases) AS BIGINT) AS confirmed,
           CAST(sum(recovered_cases) AS BIGINT) AS recovered,
           CAST(sum(death_cases) AS BIGINT) AS deaths
    FROM cases_view
    WHERE date BETWEEN DATE '2021-01-01' AND DATE '2021-06-30'
    GROUP BY country_region
)
SELECT CAST(row_number() OVER (ORDER BY country_region) AS INT) AS ordinal, country_region, confirmed, recovered, deaths
FROM totals
