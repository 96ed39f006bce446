-- Per load, products inserted, updated or deleted.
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
pdates AS (SELECT DISTINCT extract_date FROM (SELECT extract_date FROM products UNION SELECT extract_date FROM categories)),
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
  FROM pv)
SELECT CAST(strftime(extract_date, '%Y%m%d') AS INTEGER) AS load_date, product_id,
  CASE WHEN present AND NOT was THEN 'insert' WHEN was AND NOT present THEN 'delete' ELSE 'update' END AS action
FROM pev WHERE (present AND NOT was) OR (was AND NOT present) OR changed
