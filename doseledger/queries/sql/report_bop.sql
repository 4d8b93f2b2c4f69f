-- uses: report_all
SELECT * FROM report_all WHERE metric = 'bop'
