-- Training mean for every missing band quantile or floor cell.
WITH p AS (SELECT 'train' AS source, * FROM (SELECT DISTINCT ON (ID) * EXCLUDE (CLASE) FROM parcels_train)
           UNION ALL SELECT 'score' AS source, * FROM (SELECT DISTINCT ON (ID) * FROM parcels_score)),
base AS (SELECT source, ID, COLUMNS(lambda c: c LIKE 'Q\_%' ESCAPE '\' OR c = 'MAXBUILDINGFLOOR') FROM p),
cells AS (FROM base UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (source, ID))))),
means AS (SELECT column_name, avg(v) AS value FROM cells WHERE source = 'train' GROUP BY column_name)
SELECT source, ID, column_name, value FROM cells JOIN means USING (column_name) WHERE v IS NULL
