WITH
@include snapshot_log
SELECT id, name FROM roster_drops
WHERE file_name = (SELECT max(file_name) FROM accepted WHERE accepted)
