-- uses: scan_parquet
SELECT country_code, year, coalesce(COLUMNS(* EXCLUDE (country_code, year)), 0)
FROM (SELECT * FROM scan_parquet WHERE COLUMNS(*) IS NOT NULL)
PIVOT (avg(value) FOR indcode IN (
    'LP' AS lp, 'NGDPD' AS ngdpd, 'CHE_USD' AS che_usd, 'PHC_USD' AS phc_usd,
    'GGHED_USD' AS gghed_usd, 'EXT_USD' AS ext_usd, 'GGHED_GGE' AS gghed_gge))
