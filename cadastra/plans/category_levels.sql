-- Distinct values of the categorical parcel columns with their counts.
WITH p AS (SELECT DISTINCT ON (ID) * FROM parcels_train)
SELECT 'CADASTRALQUALITYID' AS column_name, CADASTRALQUALITYID AS value, count(*) AS n FROM p GROUP BY 2
UNION ALL
SELECT 'CLASE' AS column_name, CLASE AS value, count(*) AS n FROM p GROUP BY 2
