-- Each page once, with its records if it is good.
SELECT *, CASE WHEN status = 200 AND json_type(try_cast(body AS JSON), '$.value') = 'ARRAY'
               THEN json_extract(try_cast(body AS JSON), '$.value[*]') END AS records
FROM (SELECT DISTINCT * FROM api_pages)
