-- Valid products whose category is null or absent from their extract.
WITH p_d AS (SELECT DISTINCT * FROM products),
p_n AS (SELECT extract_date, product_id, count(*) AS n FROM p_d WHERE product_id IS NOT NULL GROUP BY ALL),
vp AS (SELECT p_d.* FROM p_d JOIN p_n USING (extract_date, product_id) WHERE p_n.n = 1),
c_d AS (SELECT DISTINCT * FROM categories),
c_n AS (SELECT extract_date, category_id, count(*) AS n FROM c_d WHERE category_id IS NOT NULL GROUP BY ALL),
vc AS (SELECT c_d.* FROM c_d JOIN c_n USING (extract_date, category_id) WHERE c_n.n = 1)
SELECT vp.extract_date, vp.product_id, vp.category_id,
  CASE WHEN vp.category_id IS NULL THEN 'null_category' ELSE 'unknown_category' END AS reason
FROM vp LEFT JOIN vc ON vc.extract_date = vp.extract_date AND vc.category_id = vp.category_id WHERE vc.category_id IS NULL
