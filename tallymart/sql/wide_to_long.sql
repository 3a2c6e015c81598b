WITH unpivoted AS (
    SELECT 'confirmed' AS feed, province_state, country_region, lat, long, header, n_cases
    FROM feed_confirmed UNPIVOT INCLUDE NULLS (n_cases FOR header IN (COLUMNS('^d_')))
    UNION ALL
    SELECT 'deaths', province_state, country_region, lat, long, header, n_cases
    FROM feed_deaths UNPIVOT INCLUDE NULLS (n_cases FOR header IN (COLUMNS('^d_')))
    UNION ALL
    SELECT 'recovered', province_state, country_region, lat, long, header, n_cases
    FROM feed_recovered UNPIVOT INCLUDE NULLS (n_cases FOR header IN (COLUMNS('^d_')))
)
SELECT feed, province_state, country_region, lat, long,
       make_date(
           CAST(regexp_extract(header, '^d_(\d+)_(\d+)_(\d+)$', 3) AS INT)
               + CASE WHEN CAST(regexp_extract(header, '^d_(\d+)_(\d+)_(\d+)$', 3) AS INT) >= 69 THEN 1900 ELSE 2000 END,
           CAST(regexp_extract(header, '^d_(\d+)_(\d+)_(\d+)$', 1) AS INT),
           CAST(regexp_extract(header, '^d_(\d+)_(\d+)_(\d+)$', 2) AS INT)) AS date,
       CAST(n_cases AS BIGINT) AS n_cases
FROM unpivoted
