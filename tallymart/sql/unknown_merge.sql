WITH
@include places,
relabelled AS (
    SELECT feed, country_region, lat, long,
           CASE WHEN feed = 'recovered' AND country_region = 'Quiharashga' THEN 'UNK' ELSE province_state END
               AS province_state
    FROM places
)
SELECT feed, country_region, count(DISTINCT (lat, long)) = 1 AS same_coordinates
FROM relabelled
WHERE province_state IS NULL OR province_state = 'Unknown'
GROUP BY feed, country_region
HAVING count(*) FILTER (WHERE province_state IS NULL) > 0
   AND count(*) FILTER (WHERE province_state = 'Unknown') > 0
