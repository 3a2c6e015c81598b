WITH
@include long_distinct
SELECT feed, province_state, country_region, lat, long, date, n_cases, delta FROM signed
