-- One flag per training level of the quality grade.
WITH p AS (SELECT 'train' AS source, ID, CADASTRALQUALITYID AS v FROM (SELECT DISTINCT ON (ID) * FROM parcels_train)
           UNION ALL SELECT 'score' AS source, ID, CADASTRALQUALITYID FROM (SELECT DISTINCT ON (ID) * FROM parcels_score)),
levels AS (SELECT DISTINCT v AS level FROM p WHERE source = 'train' AND v IS NOT NULL)
SELECT source, ID, level, CAST(coalesce(v = level, false) AS INTEGER) AS flag FROM p, levels
