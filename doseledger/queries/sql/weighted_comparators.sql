-- uses: group_members
SELECT level, label, year, count(*) AS n_countries, avg(per_infant) AS mean_per_infant,
       median(per_infant) AS median_per_infant, sum(tev) / sum(infants) AS pooled_per_infant
FROM group_members
GROUP BY ALL
