WITH
@include landing,
@include view
SELECT * FROM cases_view
ORDER BY date, country_region, province_state NULLS LAST
LIMIT 1000
