-- uses: landed_records
WITH RECURSIVE members AS (
    SELECT source_table, year, feed_id, record_no, NULL::TEXT AS path, record AS member
    FROM landed_records WHERE run_no = 1
    UNION ALL
    SELECT source_table, year, feed_id, record_no, concat_ws('.', path, name),
           json_extract(member, '/' || name)
    FROM (SELECT *, unnest(json_keys(member)) AS name FROM members)
), leaves AS (
    SELECT *, json_type(member) AS kind, kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS is_number
    FROM members
    WHERE kind NOT IN ('OBJECT', 'NULL') AND member::TEXT != 'NaN'
    QUALIFY member::TEXT != '"n/a"' OR NOT bool_or(is_number) OVER (PARTITION BY source_table, path)
), types AS (
    SELECT source_table, path,
           CASE WHEN bool_and(is_number AND kind != 'DOUBLE') THEN 'integer'
                WHEN bool_and(is_number) THEN 'double'
                WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
                WHEN bool_and(kind = 'ARRAY' AND json_type(member, '$[*]') <@ ['VARCHAR', 'NULL'])
                THEN 'list' ELSE 'text' END AS column_type
    FROM leaves GROUP BY ALL
)
SELECT source_table, year, feed_id, record_no, path, column_type,
       CASE WHEN column_type IN ('integer', 'double') THEN member::TEXT::DOUBLE END AS number_value,
       CASE WHEN column_type = 'list' THEN member ->> '$[*]' END AS list_value,
       CASE WHEN column_type IN ('boolean', 'text') THEN member ->> '$' END AS text_value
FROM leaves JOIN types USING (source_table, path)
