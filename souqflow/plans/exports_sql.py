"""Reference SQL (DuckDB dialect) for export jobs over stored tables.

Each statement reads the tables as views under their own names and states
what the matching job returns; tests compare the two.
"""

# Match keys: phone digits without a leading 966 and then a leading 0, with
# 966 put back in front of a nine-digit mobile number; first and last name
# tokens lower-cased.
HASH_IDENTITIES_SQL = r"""
WITH t AS (
  SELECT id, order_number, regexp_replace(phone, '[^0-9]', '', 'g') AS d0,
         regexp_extract_all(coalesce(customer_name, ''), '\S+') AS tok
  FROM shop_orders),
a AS (SELECT *, CASE WHEN d0 LIKE '966%' THEN substr(d0, 4) ELSE d0 END AS d1 FROM t),
b AS (SELECT *, CASE WHEN d1 LIKE '0%' THEN substr(d1, 2) ELSE d1 END AS d2 FROM a)
SELECT id AS order_id, order_number,
       sha256(CASE WHEN length(d2) = 9 AND d2 LIKE '5%' THEN '966' || d2 ELSE d2 END) AS phone_hash,
       CASE WHEN len(tok) >= 1 THEN sha256(lower(tok[1])) END AS fn_hash,
       CASE WHEN len(tok) >= 2 THEN sha256(lower(tok[len(tok)])) END AS ln_hash
FROM b
"""

# Sheet rows: Riyadh date, lines joined by '/' in line order, empty slots
# for missing products or SKUs.
SHEET_ROWS_SQL = r"""
WITH l AS (
  SELECT i.order_id, i.line_no, i.id, coalesce(p.name_ar, '') AS name, coalesce(p.sku, '') AS sku,
         CAST(i.quantity AS VARCHAR) AS q
  FROM order_items i LEFT JOIN products p ON p.id = i.product_id),
a AS (
  SELECT order_id, string_agg(name, '/' ORDER BY line_no, id) AS product,
         string_agg(sku, '/' ORDER BY line_no, id) AS sku, string_agg(q, '/' ORDER BY line_no, id) AS quantity
  FROM l GROUP BY order_id),
o AS (SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS d FROM shop_orders)
SELECT o.id AS order_uuid, strftime(o.created_at AT TIME ZONE 'Asia/Riyadh', '%d/%m/%Y') AS date,
       o.order_number AS order_id, 'KSA' AS country, o.customer_name AS name,
       CASE WHEN d LIKE '966%' THEN d WHEN length(d) = 9 AND d LIKE '5%' THEN '966' || d ELSE d END AS phone,
       coalesce(a.product, '') AS product, coalesce(a.sku, '') AS sku, coalesce(a.quantity, '') AS quantity,
       CAST(o.total AS VARCHAR) AS total, 'SAR' AS currency, '' AS status
FROM o LEFT JOIN a ON a.order_id = o.id
"""
