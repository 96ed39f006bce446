-- Sales of the last extract by the product's category in the first extract that held the line, and in the last one.
WITH p_d AS (SELECT DISTINCT * FROM products),
p_n AS (SELECT extract_date, product_id, count(*) AS n FROM p_d WHERE product_id IS NOT NULL GROUP BY ALL),
vp AS (SELECT p_d.* FROM p_d JOIN p_n USING (extract_date, product_id) WHERE p_n.n = 1),
c_d AS (SELECT DISTINCT * FROM categories),
c_n AS (SELECT extract_date, category_id, count(*) AS n FROM c_d WHERE category_id IS NOT NULL GROUP BY ALL),
vc AS (SELECT c_d.* FROM c_d JOIN c_n USING (extract_date, category_id) WHERE c_n.n = 1),
filed AS (
  SELECT vp.extract_date, vp.product_id, substr(vc.category_name, 1, 100) AS category
  FROM vp JOIN vc ON vp.extract_date = vc.extract_date AND vp.category_id = vc.category_id),
d_d AS (SELECT DISTINCT * FROM order_details),
d_n AS (SELECT extract_date, order_id, product_id, count(*) AS n FROM d_d
        WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL),
vd AS (SELECT d_d.* FROM d_d JOIN d_n USING (extract_date, order_id, product_id) WHERE d_n.n = 1),
entered AS (SELECT order_id, product_id, min(extract_date) AS entered FROM vd GROUP BY ALL),
final AS (SELECT * FROM vd JOIN entered USING (order_id, product_id) WHERE extract_date = (SELECT max(extract_date) FROM order_details))
SELECT a.category AS category_when_entered, b.category AS category_now, count(*) AS lines,
       CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(f.unit_price * f.quantity), 0) AS DECIMAL(38,4)) AS revenue
FROM final f
LEFT JOIN filed a ON a.product_id = f.product_id AND a.extract_date = f.entered
LEFT JOIN filed b ON b.product_id = f.product_id AND b.extract_date = f.extract_date
GROUP BY 1, 2
