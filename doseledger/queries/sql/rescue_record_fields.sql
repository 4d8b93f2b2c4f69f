-- uses: landed_records
WITH RECURSIVE declared AS (
    SELECT table_name AS source_table, upper(column_name) AS path, data_type
    FROM information_schema.columns WHERE column_name NOT IN ('updated_at', 'district_id')
), members AS (
    SELECT source_table, year, feed_id, record_no, NULL::TEXT AS path, record AS member
    FROM landed_records WHERE run_no = 1
    UNION ALL
    SELECT source_table, year, feed_id, record_no, concat_ws('.', path, name),
           json_extract(member, '/' || name)
    FROM (SELECT *, unnest(json_keys(member)) AS name
          FROM members ANTI JOIN declared USING (source_table, path))
), kinds AS (
    SELECT *, json_type(member) AS kind,
           if(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(member::TEXT AS DOUBLE), NULL) AS n
    FROM members LEFT JOIN declared USING (source_table, path)
)
SELECT source_table, year, feed_id, record_no, path,
       if(data_type IS NULL, 'undeclared', 'mistyped') AS reason,
       if(kind = 'VARCHAR', member ->> '$', NULL) AS text_value, n AS number_value,
       json(member)::TEXT AS json_value
FROM kinds
WHERE kind != 'NULL' AND n IS DISTINCT FROM 'NaN'::DOUBLE AND CASE data_type
    WHEN 'VARCHAR' THEN kind != 'VARCHAR'
    WHEN 'DOUBLE' THEN n IS NULL
    WHEN 'INTEGER' THEN coalesce(try_cast(n AS INT) != n, true)
    ELSE kind != 'OBJECT' END
