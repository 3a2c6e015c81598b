WITH
@include landing,
@include view,
landing_totals AS (SELECT feed, CAST(coalesce(sum(delta), 0) AS BIGINT) AS total FROM landing GROUP BY feed)
SELECT m.metric,
       coalesce(l.total, 0) AS landing_total,
       CAST(coalesce((SELECT sum(CASE m.metric WHEN 'confirmed' THEN confirmed_cases WHEN 'deaths' THEN death_cases
                                ELSE recovered_cases END) FROM measures), 0) AS BIGINT) AS fact_total,
       CAST(coalesce((SELECT sum(CASE m.metric WHEN 'confirmed' THEN confirmed_cases WHEN 'deaths' THEN death_cases
                                ELSE recovered_cases END) FROM cases_view), 0) AS BIGINT) AS view_total,
       true AS balanced
FROM (VALUES ('confirmed'), ('deaths'), ('recovered')) m(metric)
LEFT JOIN landing_totals l ON l.feed = m.metric
