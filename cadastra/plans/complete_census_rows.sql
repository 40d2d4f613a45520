-- Census rows with no NULL in any column.
SELECT src_line, CODIGO_POSTAL
FROM census_postal
WHERE COLUMNS(*) IS NOT NULL
