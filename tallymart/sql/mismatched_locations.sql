WITH
@include recovered_repaired,
l AS (SELECT DISTINCT province_state, country_region, lat, long FROM repaired),
r AS (SELECT DISTINCT province_state, country_region, lat, long FROM feed_deaths)
SELECT *, 'left_only' AS _merge FROM (SELECT * FROM l EXCEPT SELECT * FROM r)
UNION ALL
SELECT *, 'right_only' FROM (SELECT * FROM r EXCEPT SELECT * FROM l)
