-- Landing rows without the coordinate repair (relabel kept).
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
changes AS (
    SELECT *,
           CASE WHEN row_number() OVER w = 1 THEN n_cases ELSE n_cases - lag(n_cases) OVER w END AS signed
    FROM dated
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
