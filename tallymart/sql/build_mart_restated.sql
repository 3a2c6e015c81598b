WITH
@include landing,
usable AS (
    SELECT *, CASE WHEN n_cases > 0 OR (n_cases = 0 AND max(n_cases) OVER w <= 0) THEN n_cases END AS n
    FROM repaired
    WINDOW w AS (PARTITION BY feed, country_region, province_state ORDER BY date)
),
lowest AS (
    SELECT *, CASE WHEN n IS NOT NULL THEN min(n) OVER w END AS low
    FROM usable
    WINDOW w AS (PARTITION BY feed, country_region, province_state ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
filled AS (
    SELECT *, coalesce(max(low) OVER w, 0) AS total
    FROM lowest
    WINDOW w AS (PARTITION BY feed, country_region, province_state ORDER BY date)
),
daily AS (
    SELECT *, total - lag(total, 1, 0) OVER w AS delta
    FROM filled
    WINDOW w AS (PARTITION BY feed, country_region, province_state ORDER BY date)
)
SELECT date, country_region,
       CASE WHEN province_state IS NULL OR province_state = 'Unknown' THEN 'UNK' ELSE province_state END AS province_state,
       min(lat) AS lat, min(long) AS long,
       CAST(sum(CASE WHEN feed = 'confirmed' THEN delta ELSE 0 END) AS BIGINT) AS confirmed_cases,
       CAST(sum(CASE WHEN feed = 'deaths' THEN delta ELSE 0 END) AS BIGINT) AS death_cases,
       CAST(sum(CASE WHEN feed = 'recovered' THEN delta ELSE 0 END) AS BIGINT) AS recovered_cases
FROM daily
GROUP BY 1, 2, 3
