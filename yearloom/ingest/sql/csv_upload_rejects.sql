SELECT upload_id, line_no, reason, line FROM (${checked_upload_lines}) WHERE reason IS NOT NULL
