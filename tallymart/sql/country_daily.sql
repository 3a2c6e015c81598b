WITH
@include landing,
@include view
SELECT country_region, date,
       CAST(sum(confirmed_cases) AS BIGINT) AS confirmed,
       CAST(sum(recovered_cases) AS BIGINT) AS recovered,
       CAST(sum(death_cases) AS BIGINT) AS deaths
FROM cases_view
GROUP BY country_region, date
