WITH
@include landing,
@include view
SELECT date, country_region, province_state, confirmed_cases, death_cases, recovered_cases FROM measures
