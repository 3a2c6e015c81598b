WITH
@include long_distinct,
last_day AS (SELECT feed, max(date) AS last_date FROM signed GROUP BY feed)
SELECT s.feed, s.country_region, s.province_state,
       CAST(count(*) FILTER (WHERE n_cases IS NULL) AS BIGINT) AS n_empty,
       min(date) FILTER (WHERE n_cases IS NOT NULL) AS first_reported,
       max(date) FILTER (WHERE n_cases IS NOT NULL) AS last_reported,
       CAST(datediff('day', max(date) FILTER (WHERE n_cases IS NOT NULL), any_value(l.last_date)) AS INT) AS days_late
FROM signed s JOIN last_day l USING (feed)
GROUP BY s.feed, s.country_region, s.province_state
HAVING count(*) FILTER (WHERE n_cases IS NULL) > 0
