-- Distinct recovered rows after the relabel and the coordinate repair.
rec AS (
    SELECT CASE WHEN country_region = 'Quiharashga' THEN 'UNK' ELSE province_state END AS province_state,
           country_region, lat, long
    FROM (SELECT DISTINCT * FROM feed_recovered)
),
donors AS (
    SELECT rule, min(lat) AS lat, min(long) AS long
    FROM (
        SELECT DISTINCT 1 AS rule, lat, long FROM feed_deaths WHERE country_region = 'Ixwenashjor'
        UNION ALL SELECT DISTINCT 2, lat, long FROM feed_deaths WHERE province_state = 'Sanequiash'
        UNION ALL SELECT DISTINCT 3, lat, long FROM feed_deaths WHERE province_state = 'Ashpraquiga'
        UNION ALL SELECT DISTINCT 4, lat, long FROM feed_deaths WHERE country_region = 'Lofenashnol'
        UNION ALL SELECT DISTINCT 5, lat, long FROM feed_deaths WHERE country_region = 'Groriashrü'
    ) GROUP BY rule
),
hits AS (
    SELECT rec.*,
           CASE WHEN country_region = 'Groriashrü' AND 5 IN (SELECT rule FROM donors) THEN 5
                WHEN country_region = 'Lofenashnol' AND 4 IN (SELECT rule FROM donors) THEN 4
                WHEN province_state = 'Ashpraquiga' AND 3 IN (SELECT rule FROM donors) THEN 3
                WHEN province_state = 'Sanequiash' AND 2 IN (SELECT rule FROM donors) THEN 2
                WHEN country_region = 'Ixwenashjor' AND 1 IN (SELECT rule FROM donors) THEN 1
           END AS rule
    FROM rec
),
repaired AS (
    SELECT h.province_state, h.country_region,
           CASE WHEN h.rule IS NULL THEN h.lat ELSE d.lat END AS lat,
           CASE WHEN h.rule IS NULL THEN h.long ELSE d.long END AS long,
           h.rule IS NOT NULL AS repaired
    FROM hits h LEFT JOIN donors d ON h.rule = d.rule
)
