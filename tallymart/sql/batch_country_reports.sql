WITH
@include landing,
@include view,
@include requests,
per_country AS (
    SELECT r.request_id, r.scope, v.country_region,
           CAST(sum(v.confirmed_cases) AS BIGINT) AS confirmed,
           CAST(sum(v.recovered_cases) AS BIGINT) AS recovered,
           CAST(sum(v.death_cases) AS BIGINT) AS deaths
    FROM req r JOIN cases_view v ON v.date BETWEEN r.lo AND r.hi
    GROUP BY r.request_id, r.scope, v.country_region
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY country_region) AS INT) AS ordinal
    FROM per_country
)
SELECT request_id, ordinal, country_region, confirmed, recovered, deaths
FROM ranked
WHERE scope IS NULL OR scope = country_region
