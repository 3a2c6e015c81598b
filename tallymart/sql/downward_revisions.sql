WITH
@include long_distinct,
last_day AS (SELECT feed, max(date) AS last_date FROM signed GROUP BY feed)
SELECT s.feed, s.country_region, s.province_state,
       CAST(count(*) FILTER (WHERE delta < 0) AS BIGINT) AS n_negative,
       CAST(sum(delta) AS BIGINT) AS signed_total,
       CAST(sum(CASE WHEN delta < 0 THEN 0 ELSE delta END) AS BIGINT) AS clipped_total,
       CAST(max(n_cases) FILTER (WHERE s.date = l.last_date) AS BIGINT) AS last_count
FROM signed s JOIN last_day l USING (feed)
GROUP BY s.feed, s.country_region, s.province_state
HAVING count(*) FILTER (WHERE delta < 0) > 0
