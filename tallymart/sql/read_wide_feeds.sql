WITH cols AS (
    SELECT replace(table_name, 'feed_', '') AS feed, CAST(ordinal_position AS INT) AS position, column_name AS header
    FROM information_schema.columns
    WHERE table_name IN ('feed_confirmed', 'feed_deaths', 'feed_recovered')
      AND column_name NOT IN ('province_state', 'country_region', 'lat', 'long')
)
SELECT feed, position, header,
       make_date(
           CAST(regexp_extract(header, '^d_(\d+)_(\d+)_(\d+)$', 3) AS INT)
               + CASE WHEN CAST(regexp_extract(header, '^d_(\d+)_(\d+)_(\d+)$', 3) AS INT) >= 69 THEN 1900 ELSE 2000 END,
           CAST(regexp_extract(header, '^d_(\d+)_(\d+)_(\d+)$', 1) AS INT),
           CAST(regexp_extract(header, '^d_(\d+)_(\d+)_(\d+)$', 2) AS INT)) AS date
FROM cols
