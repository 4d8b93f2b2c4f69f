-- uses: group_members
SELECT level, label, year, n_countries, differences / scale AS gini
FROM (SELECT level, label, year,
             sum(a.infants * b.infants * abs(a.per_infant - b.per_infant)) AS differences
      FROM group_members a JOIN group_members b USING (level, label, year)
      WHERE level <> 'gavi' GROUP BY ALL)
JOIN (SELECT level, label, year, count(*) AS n_countries,
             2 * sum(infants) * sum(infants * per_infant) AS scale
      FROM group_members GROUP BY ALL) USING (level, label, year)
