-- uses: vaccine_totals
SELECT level, label, year,
       printf('%.2f', sum(thousandths) / (count(thousandths) * 1000))::DOUBLE AS value
FROM vaccine_totals
GROUP BY ALL
