WITH
@include landing
SELECT feed, province_state, country_region, lat, long, date, CAST(delta AS BIGINT) AS delta FROM landing
