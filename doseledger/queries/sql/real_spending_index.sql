-- uses: fiscal_steps
SELECT country_code, year, real_per_capita, lcu FROM fiscal_steps WHERE year >= 2023
