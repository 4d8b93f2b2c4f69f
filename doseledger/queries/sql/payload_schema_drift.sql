-- uses: logged_records
WITH RECURSIVE members(source_table, year, path, member) AS (
    SELECT source_table, year, NULL::TEXT, record FROM logged_records
    UNION ALL
    SELECT source_table, year, concat_ws('.', path, name), json_extract(member, '/' || name)
    FROM (SELECT *, unnest(json_keys(member)) AS name FROM members)
)
SELECT source_table, year, path,
       CASE json_type(member) WHEN 'VARCHAR' THEN 'string'
                              WHEN 'DOUBLE' THEN if(member::TEXT = 'NaN', 'null', 'float')
                              WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
                              ELSE lower(json_type(member)) END AS json_type,
       count(*) AS n_records, any_value(n_total) AS n_total
FROM members
JOIN (SELECT source_table, year, count(*) AS n_total FROM logged_records GROUP BY ALL)
USING (source_table, year)
WHERE json_type(member) <> 'OBJECT'
GROUP BY ALL
