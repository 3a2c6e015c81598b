WITH
@include landing,
@include view
SELECT * FROM cases_view
