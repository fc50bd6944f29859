SELECT * FROM live_addresses WHERE id NOT IN (SELECT address_id FROM address_changes)
UNION ALL
SELECT * EXCLUDE (change_seq, op, changed_at)
FROM (SELECT DISTINCT ON (address_id) * FROM address_changes ORDER BY change_seq DESC)
WHERE op <> 'DELETE'
