SELECT * EXCLUDE (is_deleted) FROM winning_changes WHERE NOT is_deleted
