-- uses: budget_rows, health_budget_matrix
SELECT country_code, country, region, gavi, year, scope, infants,
       printf('%.0f', tev / nullif(teri, 0) * 1000)::DOUBLE / 1000 AS vaccine_share_of_routine,
       printf('%.0f', te / nullif(infants, 0) * 1000)::DOUBLE / 1000 AS per_infant,
       printf('%.0f', te / nullif(lp, 0) * 1000)::DOUBLE / 1000 AS per_capita,
       printf('%.0f', ge / nullif(te, 0) * 1000)::DOUBLE / 1000 AS government_funded,
       printf('%.0f', te / nullif(ngdpd, 0) * 1000)::DOUBLE / 1000 AS to_gdp,
       printf('%.0f', te / nullif(che_usd, 0) * 1000)::DOUBLE / 1000 AS to_health_spend,
       printf('%.0f', te / nullif(phc_usd, 0) * 1000)::DOUBLE / 1000 AS to_primary_care,
       printf('%.0f', te / nullif(gghed_usd, 0) * 1000)::DOUBLE / 1000 AS to_government_health,
       printf('%.0f', te / nullif(ext_usd, 0) * 1000)::DOUBLE / 1000 AS to_external_health
FROM (SELECT *, unnest(['TEV', 'TERI']) AS scope, unnest([tev, teri]) AS te,
             unnest([gev, geri]) AS ge FROM health_budget_matrix)
JOIN (SELECT DISTINCT country_code, country, region, gavi, year, infants FROM budget_rows)
USING (country, year)
