-- Class weights N / (K * n_c).
WITH p AS (SELECT DISTINCT ON (ID) * FROM parcels_train), c AS (SELECT CLASE, count(*) AS n FROM p GROUP BY CLASE)
SELECT CLASE, n, CAST(sum(n) OVER () AS DOUBLE) / (count(*) OVER () * n) AS weight FROM c
