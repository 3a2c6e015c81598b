-- Distinct feed rows as given, one row per row and day, with the signed change.
unpivoted AS (
    SELECT 'confirmed' AS feed, rid, province_state, country_region, lat, long, header, n_cases
    FROM (SELECT *, row_number() OVER () AS rid FROM (SELECT DISTINCT * FROM feed_confirmed))
         UNPIVOT INCLUDE NULLS (n_cases FOR header IN (COLUMNS('^d_')))
    UNION ALL
    SELECT 'deaths', rid, province_state, country_region, lat, long, header, n_cases
    FROM (SELECT *, row_number() OVER () AS rid FROM (SELECT DISTINCT * FROM feed_deaths))
         UNPIVOT INCLUDE NULLS (n_cases FOR header IN (COLUMNS('^d_')))
    UNION ALL
    SELECT 'recovered', rid, province_state, country_region, lat, long, header, n_cases
    FROM (SELECT *, row_number() OVER () AS rid FROM (SELECT DISTINCT * FROM feed_recovered))
         UNPIVOT INCLUDE NULLS (n_cases FOR header IN (COLUMNS('^d_')))
),
given_long AS (
    SELECT feed, rid, province_state, country_region, lat, long, CAST(n_cases AS BIGINT) AS n_cases,
           make_date(
               CAST(regexp_extract(header, '^d_(\d+)_(\d+)_(\d+)$', 3) AS INT)
                   + CASE WHEN CAST(regexp_extract(header, '^d_(\d+)_(\d+)_(\d+)$', 3) AS INT) >= 69 THEN 1900 ELSE 2000 END,
               CAST(regexp_extract(header, '^d_(\d+)_(\d+)_(\d+)$', 1) AS INT),
               CAST(regexp_extract(header, '^d_(\d+)_(\d+)_(\d+)$', 2) AS INT)) AS date
    FROM unpivoted
),
signed AS (
    SELECT *,
           CASE WHEN row_number() OVER w = 1 THEN n_cases ELSE n_cases - lag(n_cases) OVER w END AS delta
    FROM given_long
    WINDOW w AS (PARTITION BY feed, rid ORDER BY date)
)
