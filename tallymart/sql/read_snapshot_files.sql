SELECT file_name, line_no, id AS snapshot_id, name AS snapshot_name FROM roster_drops
