WITH
@include landing,
@include view,
distinct_rows AS (
    SELECT 'feed_confirmed' AS table_name, country_region, province_state, h
    FROM (SELECT DISTINCT country_region, province_state, md5(CAST(t AS VARCHAR)) AS h FROM feed_confirmed t)
    UNION ALL
    SELECT 'feed_deaths', country_region, province_state, h
    FROM (SELECT DISTINCT country_region, province_state, md5(CAST(t AS VARCHAR)) AS h FROM feed_deaths t)
    UNION ALL
    SELECT 'feed_recovered', country_region, province_state, h
    FROM (SELECT DISTINCT country_region, province_state, md5(CAST(t AS VARCHAR)) AS h FROM feed_recovered t)
),
feed_rules AS (
    SELECT table_name, 'duplicate_location' AS rule,
           CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS violations
    FROM (SELECT table_name, country_region, province_state, count(*) AS n FROM distinct_rows GROUP BY ALL)
    GROUP BY table_name
    UNION ALL
    SELECT table_name, 'long_name',
           CAST(count(*) FILTER (WHERE length(country_region) > 100 OR length(province_state) > 100) AS BIGINT)
    FROM distinct_rows GROUP BY table_name
    UNION ALL SELECT 'feed_confirmed', 'null_country', CAST(count(*) FILTER (WHERE country_region IS NULL) AS BIGINT) FROM feed_confirmed
    UNION ALL SELECT 'feed_deaths', 'null_country', CAST(count(*) FILTER (WHERE country_region IS NULL) AS BIGINT) FROM feed_deaths
    UNION ALL SELECT 'feed_recovered', 'null_country', CAST(count(*) FILTER (WHERE country_region IS NULL) AS BIGINT) FROM feed_recovered
),
mart_rules AS (
    SELECT 'd_region' AS table_name, 'fanout' AS rule,
           CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS violations
    FROM (SELECT country_region, province_state, count(*) AS n FROM region GROUP BY ALL)
    UNION ALL
    SELECT 'f_cases', 'null_measure',
           CAST(count(*) FILTER (WHERE confirmed_cases IS NULL OR death_cases IS NULL OR recovered_cases IS NULL) AS BIGINT)
    FROM measures
    UNION ALL
    SELECT 'f_cases', 'missing_key', CAST(count(*) FILTER (WHERE r.sk_region IS NULL) AS BIGINT)
    FROM measures m LEFT JOIN region r USING (country_region, province_state)
)
SELECT table_name, rule, violations, violations = 0 AS ok FROM feed_rules
UNION ALL
SELECT table_name, rule, violations, violations = 0 AS ok FROM mart_rules
