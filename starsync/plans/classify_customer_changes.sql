-- Per load, customers inserted, updated or deleted.
WITH cu_d AS (SELECT DISTINCT rpad(customer_id, 5, ' ') AS customer_id, company_name, contact_name, address, city, country, extract_date FROM customers),
cu_n AS (SELECT extract_date, customer_id, count(*) AS n FROM cu_d WHERE customer_id IS NOT NULL GROUP BY ALL),
vcu AS (SELECT cu_d.* FROM cu_d JOIN cu_n USING (extract_date, customer_id) WHERE cu_n.n = 1),
stc AS (
  SELECT extract_date, customer_id, substr(company_name, 1, 100) AS customer_name,
         substr(city, 1, 100) AS customer_city, substr(country, 1, 100) AS customer_country
  FROM vcu),
cdates AS (SELECT DISTINCT extract_date FROM (SELECT extract_date FROM customers)),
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
  FROM cv)
SELECT CAST(strftime(extract_date, '%Y%m%d') AS INTEGER) AS load_date, customer_id,
  CASE WHEN present AND NOT was THEN 'insert' WHEN was AND NOT present THEN 'delete' ELSE 'update' END AS action
FROM cev WHERE (present AND NOT was) OR (was AND NOT present) OR changed
