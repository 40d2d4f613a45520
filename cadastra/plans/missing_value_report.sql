-- NULL (and NaN) counts per column of the labelled parcels.
WITH p AS (SELECT DISTINCT ON (ID) * FROM parcels_train),
c AS (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM p) ON COLUMNS(*) INTO NAME column_name VALUE n_null),
nan AS (UNPIVOT (SELECT sum(CAST(isnan(COLUMNS(lambda c: c LIKE 'Q\_%' ESCAPE '\' OR c IN ('AREA','GEOM_R1','GEOM_R2','GEOM_R3','GEOM_R4','MAXBUILDINGFLOOR'))) AS BIGINT)) FROM p)
        ON COLUMNS(*) INTO NAME column_name VALUE n_nan)
SELECT c.column_name, CAST(c.n_null + coalesce(nan.n_nan, 0) AS BIGINT) AS n_null, c.n_null + coalesce(nan.n_nan, 0) > 20 AS over_threshold
FROM c LEFT JOIN nan USING (column_name)
