-- Accuracy and macro precision, recall and F-scores of the stand-in prediction.
WITH p AS (SELECT DISTINCT ON (ID) * FROM parcels_train),
l AS (SELECT CLASE, row_number() OVER (ORDER BY CLASE COLLATE "C") - 1 AS i FROM (SELECT DISTINCT CLASE FROM p)),
x AS (SELECT p.CLASE AS t, l.CLASE AS pr FROM p LEFT JOIN l ON l.i = p.CONTRUCTIONYEAR % 7),
cls AS (SELECT t AS c FROM x UNION SELECT pr FROM x WHERE pr IS NOT NULL),
per AS (SELECT c,
          CAST(sum(CASE WHEN t = c AND pr = c THEN 1 ELSE 0 END) AS DOUBLE) AS tp,
          CAST(sum(CASE WHEN pr = c AND t <> c THEN 1 ELSE 0 END) AS DOUBLE) AS fp,
          CAST(sum(CASE WHEN t = c AND (pr IS NULL OR pr <> c) THEN 1 ELSE 0 END) AS DOUBLE) AS fn
        FROM cls, x GROUP BY c),
m AS (SELECT
  (SELECT CAST(sum(CASE WHEN t = pr THEN 1 ELSE 0 END) AS DOUBLE) / count(*) FROM x) AS accuracy,
  avg(CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END) AS precision_macro,
  avg(CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END) AS recall_macro,
  avg(CASE WHEN 2 * tp + fn + fp > 0 THEN 2 * tp / (2 * tp + fn + fp) ELSE 0 END) AS f1_macro,
  avg(CASE WHEN 1.25 * tp + 0.25 * fn + fp > 0 THEN 1.25 * tp / (1.25 * tp + 0.25 * fn + fp) ELSE 0 END) AS f05_macro,
  avg(CASE WHEN 5 * tp + 4 * fn + fp > 0 THEN 5 * tp / (5 * tp + 4 * fn + fp) ELSE 0 END) AS f2_macro
  FROM per)
UNPIVOT m ON accuracy, precision_macro, recall_macro, f1_macro, f05_macro, f2_macro INTO NAME metric VALUE value
