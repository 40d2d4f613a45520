-- Ordinal quality per parcel.
WITH p AS (SELECT DISTINCT ON (ID) ID, regexp_replace(CADASTRALQUALITYID, '^([1-9])\.0$', '\1') AS g FROM parcels_train)
SELECT ID, CAST(CASE g WHEN 'A' THEN 12 WHEN 'B' THEN 11 WHEN 'C' THEN 10 WHEN '1' THEN 9 WHEN '2' THEN 8
  WHEN '3' THEN 7 WHEN '4' THEN 6 WHEN '5' THEN 4 WHEN '6' THEN 3 WHEN '7' THEN 2 WHEN '8' THEN 1 WHEN '9' THEN 0 END AS DOUBLE) AS quality
FROM p
