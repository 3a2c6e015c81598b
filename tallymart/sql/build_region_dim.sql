WITH
@include landing,
@include view
SELECT sk_region, province_state, country_region, lat, long FROM region
