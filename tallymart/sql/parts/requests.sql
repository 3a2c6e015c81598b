-- Requests cut to the data's day span; NULL scope means all countries.
span AS (SELECT min(date) AS first_day, max(date) AS last_day FROM cases_view),
req AS (
    SELECT request_id,
           CASE WHEN country IS NULL OR country = 'Todos' THEN NULL ELSE country END AS scope,
           greatest(coalesce(start_date, first_day), first_day) AS lo,
           least(coalesce(end_date, last_day), last_day) AS hi
    FROM report_requests, span
)
