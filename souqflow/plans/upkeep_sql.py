"""Reference SQL (DuckDB dialect) for table upkeep jobs.

Each statement reads the tables as views under their own names and states
what the matching job returns; tests compare the two.
"""

# Usable feed rows and each slug's winner: latest issue time, then highest id.
_WINNERS = """
u AS (SELECT * FROM catalog_updates
      WHERE sku IS NOT NULL AND name_ar IS NOT NULL AND price_1 IS NOT NULL AND price_2 IS NOT NULL
        AND price_3 IS NOT NULL),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY slug ORDER BY issued_at DESC, update_id DESC) rn
                     FROM u) WHERE rn = 1)
"""

REPLAY_CATALOG_FEED_SQL = f"""
WITH {_WINNERS},
d AS (SELECT slug, min(CAST(CAST(issued_at AS DATE) + 1 AS TIMESTAMPTZ)) AS first_end,
             count(DISTINCT CAST(issued_at AS DATE)) AS days
      FROM u GROUP BY slug)
SELECT coalesce(p.slug, w.slug) AS slug,
       CASE WHEN w.slug IS NOT NULL THEN w.sku ELSE p.sku END AS sku,
       CASE WHEN w.slug IS NOT NULL THEN w.price_1 ELSE p.price_1 END AS price_1,
       CASE WHEN w.slug IS NOT NULL THEN w.price_2 ELSE p.price_2 END AS price_2,
       CASE WHEN w.slug IS NOT NULL THEN w.price_3 ELSE p.price_3 END AS price_3,
       CASE WHEN w.slug IS NOT NULL THEN true ELSE p.active END AS active,
       CASE WHEN p.slug IS NULL THEN d.first_end ELSE p.created_at END AS created_at,
       coalesce(d.days, 0)::BIGINT AS days_changed
FROM products p FULL JOIN w ON p.slug = w.slug LEFT JOIN d ON d.slug = coalesce(p.slug, w.slug)
"""

BACKFILL_SKUS_SQL = """
WITH b AS (SELECT id, slug, coalesce(sku, slug) AS sku, name_ar FROM products)
SELECT id, slug, sku, name_ar, count(*) OVER (PARTITION BY sku) > 1 AS duplicate_sku FROM b
"""

# Ids of phones without a customer row are derived from the phone.
REBUILD_CUSTOMERS_SQL = r"""
WITH h AS (
  SELECT phone, count(*) AS n, min(created_at) AS f, max(created_at) AS l,
         arg_max(customer_name, (created_at, order_number)) AS nm
  FROM shop_orders GROUP BY phone),
j AS (SELECT c.id, coalesce(c.phone, h.phone) AS phone, c.name, c.total_orders, c.first_order_date,
             c.last_order_date, h.n, h.f, h.l, h.nm
      FROM customers c FULL JOIN h ON c.phone = h.phone),
k AS (SELECT *, md5('customer' || chr(31) || phone) AS m FROM j)
SELECT coalesce(id, substr(m, 1, 8) || '-' || substr(m, 9, 4) || '-' || substr(m, 13, 4) || '-'
                    || substr(m, 17, 4) || '-' || substr(m, 21, 12)) AS id,
       phone,
       CASE WHEN n IS NOT NULL THEN nm ELSE name END AS name,
       (CASE WHEN n IS NOT NULL THEN n ELSE total_orders END)::BIGINT AS total_orders,
       CASE WHEN n IS NOT NULL THEN f ELSE first_order_date END AS first_order_date,
       CASE WHEN n IS NOT NULL THEN l ELSE last_order_date END AS last_order_date,
       n IS NOT NULL AND (id IS NULL OR total_orders IS DISTINCT FROM n OR first_order_date IS DISTINCT FROM f
                          OR last_order_date IS DISTINCT FROM l) AS mismatch
FROM k
"""

# Copies and same-body twins within 60 seconds, by direct pairing.
_REPLAY_ONE = """
SELECT '{label}' AS source, c.request_id, c.copies::BIGINT AS copies, coalesce(t.twins, 0)::BIGINT AS twins
FROM (SELECT request_id, count(*) AS copies FROM {table} GROUP BY request_id) c
LEFT JOIN (
  SELECT a.request_id, count(DISTINCT b.request_id) AS twins
  FROM (SELECT DISTINCT request_id, body, received_at FROM {table}) a
  JOIN (SELECT DISTINCT request_id, body, received_at FROM {table}) b
    ON a.body = b.body AND a.request_id <> b.request_id
   AND abs(epoch_us(a.received_at) - epoch_us(b.received_at)) <= 60000000
  GROUP BY a.request_id) t ON t.request_id = c.request_id
WHERE c.copies > 1 OR coalesce(t.twins, 0) > 0
"""

REQUEST_REPLAY_REPORT_SQL = (_REPLAY_ONE.format(label="event", table="event_requests") + " UNION ALL "
                             + _REPLAY_ONE.format(label="order", table="order_requests"))
