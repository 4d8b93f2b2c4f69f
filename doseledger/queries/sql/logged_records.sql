-- uses: logged_pages
SELECT *,
       record ->> CASE source_table WHEN 'populations' THEN 'COUNTRY_FK' WHEN 'bop' THEN 'NAME'
                                    ELSE 'COUNTRY' END AS entity,
       record ->> CASE source_table WHEN 'spending' THEN 'TYPE' WHEN 'finance' THEN 'INDCODE'
                                    WHEN 'populations' THEN 'POP_TYPE_FK'
                                    WHEN 'coverage' THEN 'VACCINECODE' END AS code,
       json_extract(record, CASE source_table WHEN 'spending' THEN 'VALUE_TRANSFORMED'
                                              WHEN 'coverage' THEN 'PERCENTAGE'
                                              WHEN 'bop' THEN 'BOP' ELSE 'VALUE' END) AS measure,
       try_cast(measure::TEXT AS DOUBLE) AS value
FROM (SELECT * EXCLUDE (body, records), unnest(records) AS record,
             unnest(range(len(records)))::INT AS record_no
      FROM logged_pages)
