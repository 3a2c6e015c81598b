WITH
@include landing,
@include view
SELECT * FROM cases_view
WHERE date BETWEEN DATE '2021-01-01' AND DATE '2021-06-30' AND country_region = 'Torkelashash'
