SELECT line_id, target_table, reason FROM (${screened_lines}) WHERE reason IS NOT NULL
