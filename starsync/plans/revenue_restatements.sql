-- Per load and month, revenue before and after the load, and the lines it added, removed or corrected.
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
facts AS (
  SELECT vd.extract_date, vd.order_id, vd.product_id, year(vh.order_date) * 100 + month(vh.order_date) AS month_key,
         coalesce(vd.unit_price * vd.quantity, 0)::DECIMAL(38,4) AS revenue
  FROM vd JOIN vh ON vh.extract_date = vd.extract_date AND vh.order_id = vd.order_id
  WHERE vh.order_date >= TIMESTAMP '1990-01-01' AND vh.order_date < TIMESTAMP '2000-01-01'
    AND EXISTS (SELECT 1 FROM stc WHERE stc.customer_id = rpad(vh.customer_id, 5, ' ') AND stc.extract_date <= vd.extract_date)
    AND EXISTS (SELECT 1 FROM st WHERE st.product_id = vd.product_id AND st.extract_date <= vd.extract_date)),
loads AS (SELECT extract_date, lag(extract_date) OVER (ORDER BY extract_date) AS earlier FROM (SELECT DISTINCT extract_date FROM vd)),
before AS (SELECT loads.extract_date, order_id, product_id, month_key, revenue FROM facts JOIN loads ON facts.extract_date = loads.earlier),
later AS (SELECT facts.* FROM facts JOIN loads USING (extract_date) WHERE earlier IS NOT NULL),
pairs AS (
  SELECT extract_date, month_key, b.revenue AS old, a.revenue AS new
  FROM before b FULL JOIN later a USING (extract_date, order_id, product_id, month_key))
SELECT strftime(extract_date, '%Y%m%d')::INT AS load_date, month_key::INT AS month_key,
       coalesce(sum(old), 0)::DECIMAL(38,4) AS revenue_before,
       coalesce(sum(new) FILTER (old IS NULL), 0)::DECIMAL(38,4) AS added,
       coalesce(sum(old) FILTER (new IS NULL), 0)::DECIMAL(38,4) AS removed,
       coalesce(sum(new - old), 0)::DECIMAL(38,4) AS corrected,
       coalesce(sum(new), 0)::DECIMAL(38,4) AS revenue_after
FROM pairs GROUP BY extract_date, month_key
