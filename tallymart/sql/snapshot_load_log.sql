WITH
@include snapshot_log
SELECT file_name, arrived_at, n_rows, null_ids, duplicate_ids, long_names, accepted,
       coalesce(accepted AND file_name = (SELECT max(file_name) FROM accepted WHERE accepted), false) AS newest_valid
FROM accepted
