WITH landed AS (
    SELECT file_name, min(arrived_at) AS arrived_at FROM roster_drops GROUP BY file_name
),
newer AS (
    SELECT a.file_name, a.arrived_at, max(b.file_name) AS newer_file
    FROM landed a JOIN landed b ON b.file_name > a.file_name AND b.arrived_at < a.arrived_at
    GROUP BY a.file_name, a.arrived_at
)
SELECT n.file_name, n.arrived_at, n.newer_file,
       CAST(floor(epoch_us(n.arrived_at - l.arrived_at) / 1000000) AS BIGINT) AS lag_seconds
FROM newer n JOIN landed l ON l.file_name = n.newer_file
