-- Codes of the quality grade in code-point order of its training values.
WITH p AS (SELECT 'train' AS source, ID, CADASTRALQUALITYID AS v FROM (SELECT DISTINCT ON (ID) * FROM parcels_train)
           UNION ALL SELECT 'score' AS source, ID, CADASTRALQUALITYID FROM (SELECT DISTINCT ON (ID) * FROM parcels_score)),
vocab AS (SELECT v, CAST(row_number() OVER (ORDER BY v COLLATE "C") - 1 AS INTEGER) AS code
          FROM (SELECT DISTINCT v FROM p WHERE source = 'train' AND v IS NOT NULL))
SELECT source, ID, code FROM p LEFT JOIN vocab USING (v)
