-- Pairwise products, products with area and squares of the shape descriptors.
SELECT ID,
  GEOM_R1 * GEOM_R2 AS GEOM_R1_x_GEOM_R2, GEOM_R1 * GEOM_R3 AS GEOM_R1_x_GEOM_R3, GEOM_R1 * GEOM_R4 AS GEOM_R1_x_GEOM_R4,
  GEOM_R2 * GEOM_R3 AS GEOM_R2_x_GEOM_R3, GEOM_R2 * GEOM_R4 AS GEOM_R2_x_GEOM_R4, GEOM_R3 * GEOM_R4 AS GEOM_R3_x_GEOM_R4,
  GEOM_R1 * AREA AS GEOM_R1_x_area, GEOM_R2 * AREA AS GEOM_R2_x_area, GEOM_R3 * AREA AS GEOM_R3_x_area, GEOM_R4 * AREA AS GEOM_R4_x_area,
  GEOM_R1 * GEOM_R1 AS GEOM_R1_2, GEOM_R2 * GEOM_R2 AS GEOM_R2_2, GEOM_R3 * GEOM_R3 AS GEOM_R3_2, GEOM_R4 * GEOM_R4 AS GEOM_R4_2
FROM (SELECT DISTINCT ON (ID) * FROM parcels_train)
