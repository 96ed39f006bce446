-- Final facts dated outside 1998-01-01 to 1999-12-31.
WITH p_d AS (SELECT DISTINCT * FROM products),
p_n AS (SELECT extract_date, product_id, count(*) AS n FROM p_d WHERE product_id IS NOT NULL GROUP BY ALL),
vp AS (SELECT p_d.* FROM p_d JOIN p_n USING (extract_date, product_id) WHERE p_n.n = 1),
c_d AS (SELECT DISTINCT * FROM categories),
c_n AS (SELECT extract_date, category_id, count(*) AS n FROM c_d WHERE category_id IS NOT NULL GROUP BY ALL),
vc AS (SELECT c_d.* FROM c_d JOIN c_n USING (extract_date, category_id) WHERE c_n.n = 1),
st AS (
  SELECT vp.extract_date, vp.product_id, substr(vp.product_name, 1, 100) AS product_name,
         vp.category_id AS product_category_id, substr(vc.category_name, 1, 100) AS product_category_name
  FROM vp JOIN vc ON vp.extract_date = vc.extract_date AND vp.category_id = vc.category_id),
cu_d AS (SELECT DISTINCT rpad(customer_id, 5, ' ') AS customer_id, company_name, contact_name, address, city, country, extract_date FROM customers),
cu_n AS (SELECT extract_date, customer_id, count(*) AS n FROM cu_d WHERE customer_id IS NOT NULL GROUP BY ALL),
vcu AS (SELECT cu_d.* FROM cu_d JOIN cu_n USING (extract_date, customer_id) WHERE cu_n.n = 1),
stc AS (
  SELECT extract_date, customer_id, substr(company_name, 1, 100) AS customer_name,
         substr(city, 1, 100) AS customer_city, substr(country, 1, 100) AS customer_country
  FROM vcu),
h_d AS (SELECT DISTINCT * FROM order_headers),
h_n AS (SELECT extract_date, order_id, count(*) AS n FROM h_d WHERE order_id IS NOT NULL GROUP BY ALL),
vh AS (SELECT h_d.* FROM h_d JOIN h_n USING (extract_date, order_id) WHERE h_n.n = 1),
d_d AS (SELECT DISTINCT * FROM order_details),
d_n AS (SELECT extract_date, order_id, product_id, count(*) AS n FROM d_d
        WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL),
vd AS (SELECT d_d.* FROM d_d JOIN d_n USING (extract_date, order_id, product_id) WHERE d_n.n = 1),
pdates AS (SELECT DISTINCT extract_date FROM (SELECT extract_date FROM products UNION SELECT extract_date FROM categories UNION SELECT extract_date FROM customers UNION SELECT extract_date FROM order_headers UNION SELECT extract_date FROM order_details)),
pks AS (SELECT DISTINCT product_id FROM st),
pg AS (
  SELECT k.product_id, d.extract_date, s.product_id IS NOT NULL AS present, s.product_name, s.product_category_id, s.product_category_name
  FROM pks k CROSS JOIN pdates d
  LEFT JOIN st s ON s.product_id = k.product_id AND s.extract_date = d.extract_date),
pl AS (
  SELECT *, coalesce(lag(present) OVER w, false) AS was,
         lag(product_name) OVER w AS p1, lag(product_category_id) OVER w AS p2, lag(product_category_name) OVER w AS p3
  FROM pg WINDOW w AS (PARTITION BY product_id ORDER BY extract_date)),
pev AS (
  SELECT *, (was AND present AND (p1 IS DISTINCT FROM product_name OR p2 IS DISTINCT FROM product_category_id
                                  OR p3 IS DISTINCT FROM product_category_name)) AS changed
  FROM pl),
popens AS (SELECT product_id, extract_date AS opened, product_name, product_category_id, product_category_name FROM pev WHERE present AND (NOT was OR changed)),
pcloses AS (SELECT product_id, extract_date AS closed FROM pev WHERE was AND (NOT present OR changed)),
pv AS (
  SELECT o.*, (SELECT min(c.closed) FROM pcloses c WHERE c.product_id = o.product_id AND c.closed > o.opened) AS closed
  FROM popens o),
pdim AS (
  SELECT CAST(row_number() OVER (ORDER BY opened, product_id) AS BIGINT) AS product_key,
         product_id, product_name, product_category_id, product_category_name,
         CAST(strftime(opened, '%Y%m%d') AS INTEGER) AS start_date,
         CAST(strftime(closed, '%Y%m%d') AS INTEGER) AS end_date,
         CAST(CASE WHEN closed IS NULL THEN 1 ELSE 0 END AS INTEGER) AS is_current,
         opened, closed
  FROM pv),
cdates AS (SELECT DISTINCT extract_date FROM (SELECT extract_date FROM products UNION SELECT extract_date FROM categories UNION SELECT extract_date FROM customers UNION SELECT extract_date FROM order_headers UNION SELECT extract_date FROM order_details)),
cks AS (SELECT DISTINCT customer_id FROM stc),
cg AS (
  SELECT k.customer_id, d.extract_date, s.customer_id IS NOT NULL AS present, s.customer_name, s.customer_city, s.customer_country
  FROM cks k CROSS JOIN cdates d
  LEFT JOIN stc s ON s.customer_id = k.customer_id AND s.extract_date = d.extract_date),
cl AS (
  SELECT *, coalesce(lag(present) OVER w, false) AS was,
         lag(customer_name) OVER w AS p1, lag(customer_city) OVER w AS p2, lag(customer_country) OVER w AS p3
  FROM cg WINDOW w AS (PARTITION BY customer_id ORDER BY extract_date)),
cev AS (
  SELECT *, (was AND present AND (p1 IS DISTINCT FROM customer_name OR p2 IS DISTINCT FROM customer_city
                                  OR p3 IS DISTINCT FROM customer_country)) AS changed
  FROM cl),
copens AS (SELECT customer_id, extract_date AS opened, customer_name, customer_city, customer_country FROM cev WHERE present AND (NOT was OR changed)),
ccloses AS (SELECT customer_id, extract_date AS closed FROM cev WHERE was AND (NOT present OR changed)),
cv AS (
  SELECT o.*, (SELECT min(c.closed) FROM ccloses c WHERE c.customer_id = o.customer_id AND c.closed > o.opened) AS closed
  FROM copens o),
cdim AS (
  SELECT CAST(row_number() OVER (ORDER BY opened, customer_id) AS BIGINT) AS customer_key,
         customer_id, customer_name, customer_city, customer_country,
         CAST(strftime(opened, '%Y%m%d') AS INTEGER) AS start_date,
         CAST(strftime(closed, '%Y%m%d') AS INTEGER) AS end_date,
         CAST(CASE WHEN closed IS NULL THEN 1 ELSE 0 END AS INTEGER) AS is_current,
         opened, closed
  FROM cv),
sf AS (
  -- staged facts of every extract, with the keys of the dimensions as of that extract's load
  SELECT vd.extract_date, vd.order_id,
         (SELECT max(customer_key) FROM cdim c WHERE c.customer_id = rpad(vh.customer_id, 5, ' ') AND c.opened <= vd.extract_date) AS customer_key,
         CAST(strftime(vh.order_date, '%Y%m%d') AS INTEGER) AS order_date_key,
         (SELECT max(product_key) FROM pdim p WHERE p.product_id = vd.product_id AND p.opened <= vd.extract_date) AS product_key,
         vd.unit_price AS actual_order_unit_price, vd.quantity AS actual_order_quantity
  FROM vd JOIN vh ON vd.extract_date = vh.extract_date AND vd.order_id = vh.order_id
  WHERE vh.order_date >= TIMESTAMP '1990-01-01' AND vh.order_date < TIMESTAMP '2000-01-01'),
sfk AS (SELECT * FROM sf WHERE customer_key IS NOT NULL AND product_key IS NOT NULL)
SELECT order_id, customer_key, order_date_key, product_key, actual_order_unit_price, actual_order_quantity FROM sfk WHERE extract_date = (SELECT max(extract_date) FROM order_details) AND order_date_key IS NOT NULL AND (order_date_key < 19980101 OR order_date_key > 19991231)
