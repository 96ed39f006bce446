-- Valid products with the category of the same extract, names cut at 100 characters.
WITH p_d AS (SELECT DISTINCT * FROM products),
p_n AS (SELECT extract_date, product_id, count(*) AS n FROM p_d WHERE product_id IS NOT NULL GROUP BY ALL),
vp AS (SELECT p_d.* FROM p_d JOIN p_n USING (extract_date, product_id) WHERE p_n.n = 1),
c_d AS (SELECT DISTINCT * FROM categories),
c_n AS (SELECT extract_date, category_id, count(*) AS n FROM c_d WHERE category_id IS NOT NULL GROUP BY ALL),
vc AS (SELECT c_d.* FROM c_d JOIN c_n USING (extract_date, category_id) WHERE c_n.n = 1),
st AS (
  SELECT vp.extract_date, vp.product_id, substr(vp.product_name, 1, 100) AS product_name,
         vp.category_id AS product_category_id, substr(vc.category_name, 1, 100) AS product_category_name
  FROM vp JOIN vc ON vp.extract_date = vc.extract_date AND vp.category_id = vc.category_id)
SELECT * FROM st
