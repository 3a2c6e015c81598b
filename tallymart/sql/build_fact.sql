WITH
@include landing,
@include view
SELECT r.sk_region,
       CAST(year(m.date) * 10000 + month(m.date) * 100 + day(m.date) AS INT) AS sk_date,
       m.confirmed_cases, m.death_cases, m.recovered_cases
FROM measures m LEFT JOIN region r USING (country_region, province_state)
