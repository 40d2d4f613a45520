-- Truth against the construction-year stand-in prediction.
WITH p AS (SELECT DISTINCT ON (ID) * FROM parcels_train),
l AS (SELECT CLASE, row_number() OVER (ORDER BY CLASE COLLATE "C") - 1 AS i FROM (SELECT DISTINCT CLASE FROM p)),
x AS (SELECT p.CLASE AS true_class, l.CLASE AS predicted_class FROM p LEFT JOIN l ON l.i = p.CONTRUCTIONYEAR % 7),
c AS (SELECT true_class, predicted_class, count(*) AS n FROM x GROUP BY ALL)
SELECT *, n / sum(n) OVER (PARTITION BY true_class) AS share_of_true FROM c
