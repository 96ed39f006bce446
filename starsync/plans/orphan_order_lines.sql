-- Valid lines whose order or product is missing from the same extract.
WITH p_d AS (SELECT DISTINCT * FROM products),
p_n AS (SELECT extract_date, product_id, count(*) AS n FROM p_d WHERE product_id IS NOT NULL GROUP BY ALL),
vp AS (SELECT p_d.* FROM p_d JOIN p_n USING (extract_date, product_id) WHERE p_n.n = 1),
c_d AS (SELECT DISTINCT * FROM categories),
c_n AS (SELECT extract_date, category_id, count(*) AS n FROM c_d WHERE category_id IS NOT NULL GROUP BY ALL),
vc AS (SELECT c_d.* FROM c_d JOIN c_n USING (extract_date, category_id) WHERE c_n.n = 1),
h_d AS (SELECT DISTINCT * FROM order_headers),
h_n AS (SELECT extract_date, order_id, count(*) AS n FROM h_d WHERE order_id IS NOT NULL GROUP BY ALL),
vh AS (SELECT h_d.* FROM h_d JOIN h_n USING (extract_date, order_id) WHERE h_n.n = 1),
d_d AS (SELECT DISTINCT * FROM order_details),
d_n AS (SELECT extract_date, order_id, product_id, count(*) AS n FROM d_d
        WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL),
vd AS (SELECT d_d.* FROM d_d JOIN d_n USING (extract_date, order_id, product_id) WHERE d_n.n = 1)
SELECT vd.extract_date, vd.order_id, vd.product_id, vh.order_id IS NULL AS missing_order, vp.product_id IS NULL AS missing_product
FROM vd LEFT JOIN vh ON vh.extract_date = vd.extract_date AND vh.order_id = vd.order_id
LEFT JOIN vp ON vp.extract_date = vd.extract_date AND vp.product_id = vd.product_id
WHERE vh.order_id IS NULL OR vp.product_id IS NULL
