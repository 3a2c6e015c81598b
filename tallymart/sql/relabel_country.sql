SELECT CASE WHEN country_region = 'Quiharashga' THEN 'UNK' ELSE province_state END AS province_state,
       country_region, lat, long, coalesce(country_region = 'Quiharashga', false) AS changed
FROM (SELECT DISTINCT * FROM feed_recovered)
