WITH
@include places,
named AS (
    SELECT feed, country_region,
           CASE WHEN province_state IS NULL OR province_state = 'Unknown' THEN 'UNK' ELSE province_state END
               AS province_state, lat, long
    FROM places
)
SELECT country_region, province_state, CAST(count(DISTINCT (lat, long)) AS BIGINT) AS n_pairs,
       list_sort(list(DISTINCT feed)) AS feeds
FROM named GROUP BY country_region, province_state
HAVING count(DISTINCT (lat, long)) > 1
