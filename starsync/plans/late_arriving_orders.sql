-- Orders first seen after the first extract on or after their order day.
WITH h_d AS (SELECT DISTINCT * FROM order_headers),
h_n AS (SELECT extract_date, order_id, count(*) AS n FROM h_d WHERE order_id IS NOT NULL GROUP BY ALL),
vh AS (SELECT h_d.* FROM h_d JOIN h_n USING (extract_date, order_id) WHERE h_n.n = 1),
d AS (SELECT extract_date, row_number() OVER (ORDER BY extract_date) AS pos FROM (
  SELECT extract_date FROM products UNION SELECT extract_date FROM categories UNION SELECT extract_date FROM customers
  UNION SELECT extract_date FROM order_headers UNION SELECT extract_date FROM order_details)),
f AS (SELECT order_id, min(extract_date) AS first_seen FROM vh GROUP BY 1),
r AS (SELECT f.order_id, f.first_seen, vh.order_date FROM f JOIN vh ON vh.order_id = f.order_id AND vh.extract_date = f.first_seen),
x AS (SELECT r.*, (SELECT min(extract_date) FROM d WHERE d.extract_date >= CAST(r.order_date AS DATE)) AS due FROM r WHERE r.order_date IS NOT NULL)
SELECT x.order_id, x.order_date, x.due, x.first_seen, CAST(a.pos - b.pos AS INTEGER) AS extracts_late
FROM x JOIN d a ON a.extract_date = x.first_seen JOIN d b ON b.extract_date = x.due WHERE x.first_seen > x.due
