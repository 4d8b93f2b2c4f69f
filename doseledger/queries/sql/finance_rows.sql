SELECT country AS raw_code, year, indcode, if(isnan(value), NULL, value) AS value
FROM finance
WHERE indcode IN ('LP', 'NGDPD', 'CHE_USD', 'PHC_USD', 'GGHED_USD', 'EXT_USD', 'GGHED_GGE')
