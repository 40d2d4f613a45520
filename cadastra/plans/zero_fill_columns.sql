-- The fill constant for every missing numeric cell outside the exempt floor column.
WITH p AS (SELECT DISTINCT ON (ID) * FROM parcels_train),
base AS (SELECT ID, COLUMNS(lambda c: c NOT IN ('ID', 'CADASTRALQUALITYID', 'CLASE', 'MAXBUILDINGFLOOR'))::DOUBLE FROM p),
cells AS (FROM base UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (ID)))))
SELECT ID, column_name, 0.0 AS value FROM cells WHERE v IS NULL OR isnan(CAST(v AS DOUBLE))
