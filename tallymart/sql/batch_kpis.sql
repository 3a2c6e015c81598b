WITH
@include landing,
@include view,
@include requests
SELECT r.request_id,
       CAST(coalesce(sum(v.confirmed_cases), 0) AS BIGINT) AS confirmed,
       CAST(coalesce(sum(v.recovered_cases), 0) AS BIGINT) AS recovered,
       CAST(coalesce(sum(v.death_cases), 0) AS BIGINT) AS deaths
FROM req r
LEFT JOIN cases_view v
  ON v.date BETWEEN r.lo AND r.hi AND (r.scope IS NULL OR v.country_region = r.scope)
GROUP BY r.request_id
