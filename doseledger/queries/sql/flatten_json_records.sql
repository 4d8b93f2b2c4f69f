-- uses: logged_records
SELECT page_id, record_no, source_table, year,
       coalesce(record ->> 'COUNTRY', record ->> 'COUNTRY_FK', record ->> 'NAME') AS entity,
       record ->> '$.SOURCE.CODE' AS source_code,
       record ->> '$.SOURCE.REVIEW.STATE' AS review_state,
       (record ->> '$.SOURCE.REVIEW.ROUND')::INT AS review_round,
       json_extract(record, '$.FLAGS')::TEXT[] AS flags, record ->> 'NOTE' AS note
FROM logged_records
