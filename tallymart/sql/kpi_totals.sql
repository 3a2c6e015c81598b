WITH
@include landing,
@include view,
totals AS (
    SELECT CAST(coalesce(sum(confirmed_cases), 0) AS BIGINT) AS confirmed,
           CAST(coalesce(sum(recovered_cases), 0) AS BIGINT) AS recovered,
           CAST(coalesce(sum(death_cases), 0) AS BIGINT) AS deaths
    FROM cases_view
    WHERE date BETWEEN DATE '2021-01-01' AND DATE '2021-06-30'
)
SELECT confirmed, recovered, deaths,
       format('{:,}', confirmed) AS confirmed_text,
       format('{:,}', recovered) AS recovered_text,
       format('{:,}', deaths) AS deaths_text
FROM totals
