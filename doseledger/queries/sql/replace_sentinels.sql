-- uses: edition_cells
SELECT country_code, subject_code, year, cell,
       CASE WHEN cell IN ('', 'n/a', 'NA') THEN NULL WHEN cell = '--' THEN '0' ELSE cell END
           AS resolved
FROM edition_cells
WHERE edition = 1
