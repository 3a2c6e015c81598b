WITH
@include landing,
@include view
SELECT country_region, date,
       avg(confirmed) OVER (PARTITION BY country_region ORDER BY date
                            RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS confirmed_avg
FROM (SELECT country_region, date, sum(confirmed_cases) AS confirmed FROM cases_view GROUP BY country_region, date)
