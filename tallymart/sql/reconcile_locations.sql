WITH l AS (SELECT DISTINCT province_state, country_region, lat, long FROM feed_recovered),
     r AS (SELECT DISTINCT province_state, country_region, lat, long FROM feed_confirmed)
SELECT coalesce(l.province_state, r.province_state) AS province_state,
       coalesce(l.country_region, r.country_region) AS country_region,
       CASE WHEN l.country_region IS NOT NULL THEN l.lat ELSE r.lat END AS lat,
       CASE WHEN l.country_region IS NOT NULL THEN l.long ELSE r.long END AS long,
       CASE WHEN l.country_region IS NOT NULL AND r.country_region IS NOT NULL THEN 'both'
            WHEN l.country_region IS NOT NULL THEN 'left_only' ELSE 'right_only' END AS _merge
FROM l FULL JOIN r
  ON l.province_state IS NOT DISTINCT FROM r.province_state AND l.country_region = r.country_region
 AND l.lat IS NOT DISTINCT FROM r.lat AND l.long IS NOT DISTINCT FROM r.long
