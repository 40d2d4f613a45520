-- Running mean of the class code within the quality grade in ID order; full totals for scoring rows.
WITH t AS (SELECT DISTINCT ON (ID) ID, CADASTRALQUALITYID AS c, CLASE FROM parcels_train),
l AS (SELECT CLASE, row_number() OVER (ORDER BY CLASE COLLATE "C") - 1 AS y FROM (SELECT DISTINCT CLASE FROM t)),
ty AS (SELECT t.ID, t.c, CAST(l.y AS DOUBLE) AS y FROM t JOIN l USING (CLASE)),
pr AS (SELECT avg(y) AS p FROM ty),
tr AS (SELECT 'train' AS source, ID,
         (coalesce(sum(y) OVER w, 0) + p) / (coalesce(count(y) OVER w, 0) + 1) AS encoded
       FROM ty, pr WINDOW w AS (PARTITION BY c ORDER BY ID COLLATE "C" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
tot AS (SELECT c, sum(y) AS s, count(*) AS n FROM ty GROUP BY c),
sc AS (SELECT 'score' AS source, s.ID,
         CASE WHEN tot.n >= 2 THEN (tot.s + p) / (tot.n + 1) ELSE p END AS encoded
       FROM (SELECT DISTINCT ON (ID) ID, CADASTRALQUALITYID AS c FROM parcels_score) s
       LEFT JOIN tot ON s.c IS NOT DISTINCT FROM tot.c, pr)
SELECT * FROM tr UNION ALL SELECT * FROM sc
