WITH
@include landing
SELECT country_region,
       CAST(coalesce(sum(CASE WHEN feed = 'confirmed' THEN delta END), 0) AS BIGINT) AS confirmed,
       CAST(coalesce(sum(CASE WHEN feed = 'recovered' THEN delta END), 0) AS BIGINT) AS recovered,
       CAST(coalesce(sum(CASE WHEN feed = 'deaths' THEN delta END), 0) AS BIGINT) AS deaths
FROM landing
WHERE date BETWEEN DATE '2021-01-01' AND DATE '2021-06-30'
GROUP BY country_region
