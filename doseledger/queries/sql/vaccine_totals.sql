-- uses: spending_rows
SELECT *
FROM (SELECT unnest(['region', 'gavi', 'country']) AS level,
             unnest([region, gavi, country]) AS label,
             year, printf('%.0f', amount * 1000)::DOUBLE::HUGEINT AS thousandths
      FROM spending_rows WHERE type = 'TEV')
WHERE label IS NOT NULL
