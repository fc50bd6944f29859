SELECT table_name, column_name, list_position(json_keys(counts), column_name)::INT AS ordinal,
       (counts ->> column_name)::BIGINT AS non_null_rows, (counts ->> 'id')::BIGINT AS row_count
FROM (SELECT *, unnest(json_keys(counts)) AS column_name FROM counted)
