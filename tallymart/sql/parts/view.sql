-- Star view: daily measures per place, region attributes by place.
measures AS (
    SELECT date, country_region, province_state,
           CAST(sum(CASE WHEN feed = 'confirmed' THEN delta ELSE 0 END) AS BIGINT) AS confirmed_cases,
           CAST(sum(CASE WHEN feed = 'deaths' THEN delta ELSE 0 END) AS BIGINT) AS death_cases,
           CAST(sum(CASE WHEN feed = 'recovered' THEN delta ELSE 0 END) AS BIGINT) AS recovered_cases
    FROM landing
    GROUP BY date, country_region, province_state
),
region AS (
    SELECT CAST(row_number() OVER (ORDER BY country_region, province_state, lat NULLS LAST, long NULLS LAST) AS BIGINT)
               AS sk_region,
           province_state, country_region, lat, long
    FROM (SELECT DISTINCT country_region, province_state, lat, long FROM landing)
),
cases_view AS (
    SELECT m.date, m.country_region, m.province_state, r.lat, r.long,
           CASE WHEN m.confirmed_cases < 0 THEN 0 ELSE m.confirmed_cases END AS confirmed_cases,
           CASE WHEN m.death_cases < 0 THEN 0 ELSE m.death_cases END AS death_cases,
           CASE WHEN m.recovered_cases < 0 THEN 0 ELSE m.recovered_cases END AS recovered_cases
    FROM measures m LEFT JOIN region r USING (country_region, province_state)
)
