-- Text values longer than 100 characters in valid rows.
WITH p_d AS (SELECT DISTINCT * FROM products),
p_n AS (SELECT extract_date, product_id, count(*) AS n FROM p_d WHERE product_id IS NOT NULL GROUP BY ALL),
vp AS (SELECT p_d.* FROM p_d JOIN p_n USING (extract_date, product_id) WHERE p_n.n = 1),
c_d AS (SELECT DISTINCT * FROM categories),
c_n AS (SELECT extract_date, category_id, count(*) AS n FROM c_d WHERE category_id IS NOT NULL GROUP BY ALL),
vc AS (SELECT c_d.* FROM c_d JOIN c_n USING (extract_date, category_id) WHERE c_n.n = 1),
cu_d AS (SELECT DISTINCT rpad(customer_id, 5, ' ') AS customer_id, company_name, contact_name, address, city, country, extract_date FROM customers),
cu_n AS (SELECT extract_date, customer_id, count(*) AS n FROM cu_d WHERE customer_id IS NOT NULL GROUP BY ALL),
vcu AS (SELECT cu_d.* FROM cu_d JOIN cu_n USING (extract_date, customer_id) WHERE cu_n.n = 1),
x AS (
  SELECT 'products' AS t, 'product_name' AS c, product_name AS v, extract_date FROM vp
  UNION ALL SELECT 'categories', 'category_name', category_name, extract_date FROM vc
  UNION ALL SELECT 'customers', 'company_name', company_name, extract_date FROM vcu
  UNION ALL SELECT 'customers', 'city', city, extract_date FROM vcu
  UNION ALL SELECT 'customers', 'country', country, extract_date FROM vcu)
SELECT t AS "table", c AS "column", v AS value, CAST(length(v) AS INTEGER) AS length, count(DISTINCT extract_date) AS extracts
FROM x WHERE length(v) > 100 GROUP BY 1, 2, 3, 4
