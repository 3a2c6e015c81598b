WITH
@include places
SELECT feed, CAST(count(DISTINCT (country_region, province_state)) AS BIGINT) AS n_locations
FROM places GROUP BY feed
