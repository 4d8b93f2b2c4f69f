SELECT iso, subject_code, heading[2:]::INT AS year, cell
FROM macro_update UNPIVOT INCLUDE NULLS (cell FOR heading IN (COLUMNS('^y[0-9]{4}$')))
