WITH
spelt AS (
    SELECT country_region, province_state, min(rank) AS rank,
           lower(trim(nfc_normalize(country_region))) AS country_key, lower(trim(nfc_normalize(province_state))) AS province_key
    FROM (SELECT country_region, province_state, 0 AS rank FROM main.feed_deaths
          UNION ALL SELECT country_region, province_state, 1 FROM main.feed_confirmed
          UNION ALL SELECT country_region, province_state, 2 FROM main.feed_recovered)
    GROUP BY country_region, province_state
),
named AS (
    SELECT country_region AS old_country, province_state AS old_province,
           first_value(country_region) OVER (PARTITION BY country_key ORDER BY rank, country_region) AS new_country,
           CASE WHEN province_state IS NOT NULL THEN
               first_value(province_state) OVER (PARTITION BY country_key, province_key ORDER BY rank, province_state) END AS new_province
    FROM spelt
),
feed_confirmed AS (
    SELECT f.* REPLACE (n.new_country AS country_region, n.new_province AS province_state)
    FROM main.feed_confirmed f JOIN named n ON f.country_region = n.old_country AND f.province_state IS NOT DISTINCT FROM n.old_province
),
feed_deaths AS (
    SELECT f.* REPLACE (n.new_country AS country_region, n.new_province AS province_state)
    FROM main.feed_deaths f JOIN named n ON f.country_region = n.old_country AND f.province_state IS NOT DISTINCT FROM n.old_province
),
feed_recovered AS (
    SELECT f.* REPLACE (n.new_country AS country_region, n.new_province AS province_state)
    FROM main.feed_recovered f JOIN named n ON f.country_region = n.old_country AND f.province_state IS NOT DISTINCT FROM n.old_province
),
@include landing,
@include view
SELECT * FROM cases_view
