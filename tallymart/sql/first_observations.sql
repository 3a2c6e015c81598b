WITH
@include long_distinct
SELECT feed, province_state, country_region, lat, long, date, n_cases
FROM signed
QUALIFY row_number() OVER (PARTITION BY feed, rid ORDER BY date) = 1
