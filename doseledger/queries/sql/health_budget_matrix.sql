-- uses: budget_rows
WITH means AS (
    SELECT country, year, 'spending' AS side, type AS code,
           sum(spent) / (count(*) * 1000) AS mean
    FROM budget_rows WHERE spent IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT country, year, 'finance', indcode, sum(financed) / (count(*) * 1000)
    FROM budget_rows WHERE financed IS NOT NULL GROUP BY ALL
)
SELECT country, year,
       sum(if(code = 'TEV', mean, 0)) AS tev, sum(if(code = 'GEV', mean, 0)) AS gev,
       sum(if(code = 'TERI', mean, 0)) AS teri, sum(if(code = 'GERI', mean, 0)) AS geri,
       sum(if(code = 'LP', mean, 0)) AS lp, sum(if(code = 'NGDPD', mean, 0)) AS ngdpd,
       sum(if(code = 'CHE_USD', mean, 0)) AS che_usd, sum(if(code = 'PHC_USD', mean, 0)) AS phc_usd,
       sum(if(code = 'GGHED_USD', mean, 0)) AS gghed_usd,
       sum(if(code = 'EXT_USD', mean, 0)) AS ext_usd,
       sum(if(code = 'GGHED_GGE', mean, 0)) AS gghed_gge
FROM means
WHERE country IS NOT NULL
GROUP BY country, year
HAVING count(DISTINCT side) = 2
