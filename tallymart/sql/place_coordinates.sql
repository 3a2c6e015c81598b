WITH
@include landing,
@include view
SELECT country_region, province_state,
       list({'lat': lat, 'long': long} ORDER BY lat NULLS LAST, long NULLS LAST) AS coordinates,
       count(*) > 1 AS several
FROM region
GROUP BY country_region, province_state
