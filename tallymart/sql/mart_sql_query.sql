WITH
@include landing,
@include view
SELECT v.country_region, v.province_state, v.date, v.confirmed_cases
FROM cases_view v
JOIN (SELECT country_region, province_state, max(confirmed_cases) AS highest
      FROM cases_view GROUP BY country_region, province_state) h
  ON v.country_region = h.country_region AND v.province_state = h.province_state AND v.confirmed_cases = h.highest
WHERE h.highest > 0
