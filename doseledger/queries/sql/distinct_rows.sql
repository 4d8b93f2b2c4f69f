SELECT DISTINCT s.country AS country_code, nameworken AS country, whoregionc AS region,
       gavi_income_status AS gavi
FROM spending s
