-- Use classes numbered in code-point order.
SELECT CLASE, CAST(row_number() OVER (ORDER BY CLASE COLLATE "C") - 1 AS INTEGER) AS label_index
FROM (SELECT DISTINCT CLASE FROM parcels_train WHERE CLASE IS NOT NULL)
