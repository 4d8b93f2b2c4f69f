-- uses: report_fin_sus
WITH winners AS (
    SELECT DISTINCT ON (country, year, type) * FROM spending_revisions
    ORDER BY revised_at DESC, revision_id DESC
), revised AS (
    SELECT *, if(isnan(value_transformed), NULL, value_transformed) AS amount
    FROM (FROM spending ANTI JOIN winners USING (country, year, type)
          UNION ALL BY NAME FROM winners WHERE NOT withdrawn)
), pairs AS (
    SELECT year, unnest(['region', 'gavi', 'country']) AS level,
           unnest([t.whoregionc, t.gavi_income_status, t.nameworken]) AS filed,
           CASE WHEN t.amount <> 0 THEN printf('%.0f', g.amount / t.amount * 10000)::HUGEINT
                WHEN t.amount = 0 AND g.amount <> 0 THEN 0 END AS hundredths
    FROM revised t JOIN revised g USING (country, year) WHERE t.type = 'TEV' AND g.type = 'GEV'
), rebuilt AS (
    SELECT level, coalesce(label, filed) AS label, year,
           printf('%.2f', sum(hundredths) / (count(hundredths) * 100))::DOUBLE AS value
    FROM (FROM pairs UNION ALL BY NAME
          SELECT level, filed, unnest(range(2018, 2024))::INT AS year
          FROM pairs WHERE level = 'country')
    LEFT JOIN label_map ON raw_label = filed
    WHERE filed IS NOT NULL AND year BETWEEN 2018 AND 2023
    GROUP BY ALL
)
SELECT level, label, year, o.value AS old_value, n.value AS new_value,
       CASE WHEN o.year IS NULL THEN 'added' WHEN n.year IS NULL THEN 'removed'
            WHEN o.value IS DISTINCT FROM n.value THEN 'changed' ELSE 'same' END AS change
FROM report_fin_sus o FULL JOIN rebuilt n USING (level, label, year)
