-- Parcels per use class and share of the total.
WITH p AS (SELECT DISTINCT ON (ID) * FROM parcels_train)
SELECT CLASE, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM p GROUP BY CLASE
