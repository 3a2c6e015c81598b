-- Per snapshot file: line count, rule breaches and acceptance.
per_id AS (
    SELECT file_name, id, count(*) AS k FROM roster_drops WHERE id IS NOT NULL GROUP BY file_name, id
),
per_file AS (
    SELECT f.file_name, min(f.arrived_at) AS arrived_at, CAST(count(*) AS BIGINT) AS n_rows,
           CAST(count(*) FILTER (WHERE f.id IS NULL) AS BIGINT) AS null_ids,
           CAST(count(*) FILTER (WHERE length(f.name) > 100) AS BIGINT) AS long_names
    FROM roster_drops f GROUP BY f.file_name
),
logged AS (
    SELECT p.*, CAST(coalesce((SELECT sum(k - 1) FROM per_id i WHERE i.file_name = p.file_name), 0) AS BIGINT)
               AS duplicate_ids
    FROM per_file p
),
accepted AS (
    SELECT *, null_ids = 0 AND duplicate_ids = 0 AND long_names = 0 AS accepted FROM logged
)
