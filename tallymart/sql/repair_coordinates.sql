WITH
@include recovered_repaired
SELECT province_state, country_region, lat, long, repaired FROM repaired
