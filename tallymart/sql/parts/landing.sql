-- Landing rows of the three feeds: exact repeats once, recovered relabel and
-- coordinate repair, daily change floored at 0, unknown provinces as 'UNK'.
long_rows AS (
    SELECT 'confirmed' AS feed, province_state, country_region, lat, long, header, n_cases
    FROM (SELECT DISTINCT * FROM feed_confirmed) UNPIVOT INCLUDE NULLS (n_cases FOR header IN (COLUMNS('^d_')))
    UNION ALL
    SELECT 'deaths', province_state, country_region, lat, long, header, n_cases
    FROM (SELECT DISTINCT * FROM feed_deaths) UNPIVOT INCLUDE NULLS (n_cases FOR header IN (COLUMNS('^d_')))
    UNION ALL
    SELECT 'recovered', province_state, country_region, lat, long, header, n_cases
    FROM (SELECT DISTINCT * FROM feed_recovered) UNPIVOT INCLUDE NULLS (n_cases FOR header IN (COLUMNS('^d_')))
),
dated AS (
    SELECT feed,
           CASE WHEN feed = 'recovered' AND country_region = 'Quiharashga' THEN 'UNK' ELSE province_state END
               AS province_state,
           country_region, lat, long, CAST(n_cases AS BIGINT) AS n_cases,
           make_date(
               CAST(regexp_extract(header, '^d_(\d+)_(\d+)_(\d+)$', 3) AS INT)
                   + CASE WHEN CAST(regexp_extract(header, '^d_(\d+)_(\d+)_(\d+)$', 3) AS INT) >= 69 THEN 1900 ELSE 2000 END,
               CAST(regexp_extract(header, '^d_(\d+)_(\d+)_(\d+)$', 1) AS INT),
               CAST(regexp_extract(header, '^d_(\d+)_(\d+)_(\d+)$', 2) AS INT)) AS date
    FROM long_rows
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
rule_hits AS (
    SELECT d.*,
           CASE WHEN feed <> 'recovered' THEN NULL
                WHEN country_region = 'Groriashrü' AND 5 IN (SELECT rule FROM donors) THEN 5
                WHEN country_region = 'Lofenashnol' AND 4 IN (SELECT rule FROM donors) THEN 4
                WHEN province_state = 'Ashpraquiga' AND 3 IN (SELECT rule FROM donors) THEN 3
                WHEN province_state = 'Sanequiash' AND 2 IN (SELECT rule FROM donors) THEN 2
                WHEN country_region = 'Ixwenashjor' AND 1 IN (SELECT rule FROM donors) THEN 1
           END AS rule
    FROM dated d
),
repaired AS (
    SELECT h.feed, h.province_state, h.country_region,
           CASE WHEN h.rule IS NULL THEN h.lat ELSE r.lat END AS lat,
           CASE WHEN h.rule IS NULL THEN h.long ELSE r.long END AS long,
           h.date, h.n_cases
    FROM rule_hits h LEFT JOIN donors r ON h.rule = r.rule
),
changes AS (
    SELECT *,
           CASE WHEN row_number() OVER w = 1 THEN n_cases ELSE n_cases - lag(n_cases) OVER w END AS signed
    FROM repaired
    WINDOW w AS (PARTITION BY feed, country_region, province_state ORDER BY date)
),
landing AS (
    SELECT feed,
           CASE WHEN province_state IS NULL OR province_state = 'Unknown' THEN 'UNK' ELSE province_state END
               AS province_state,
           country_region, lat, long, date,
           CASE WHEN signed < 0 THEN 0 ELSE signed END AS delta
    FROM changes
)
