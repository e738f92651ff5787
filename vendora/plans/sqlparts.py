"""Shared common-table expressions of the reference SQL (DuckDB dialect).

They restate the mart rules in SQL so that each job's SQL twin is
self-contained: one row per order, the line mart, the return mart and the
de-duplicated daily series.
"""

ORDER_ONCE = """order_once AS (
  SELECT DISTINCT order_id, customer_id, zip, order_date,
         lower(trim(order_status)) AS order_status,
         lower(trim(payment_method)) AS payment_method,
         device_type, order_source
  FROM shop_orders)"""

LINE_FACT = """line_fact AS (
  SELECT i.order_id, i.product_id, i.quantity, i.unit_price, i.discount_amount, i.promo_id,
         o.order_date, o.order_status, o.payment_method,
         p.category, p.segment, p.size, p.cogs,
         pr.promo_type, pr.promo_channel, z.region,
         CAST(i.unit_price * i.quantity AS DECIMAL(33,2)) AS revenue,
         CAST(i.unit_price * i.quantity - p.cogs * i.quantity AS DECIMAL(38,2)) AS gross_profit,
         CAST(i.discount_amount AS DOUBLE)
           / NULLIF(CAST(i.unit_price * i.quantity + i.discount_amount AS DOUBLE), 0) AS discount_rate,
         i.promo_id IS NOT NULL AS promo_used,
         CAST(year(o.order_date) AS INTEGER) AS year,
         CAST(month(o.order_date) AS INTEGER) AS month
  FROM order_items i
  LEFT JOIN order_once o ON i.order_id = o.order_id
  LEFT JOIN products p ON i.product_id = p.product_id
  LEFT JOIN promotions pr ON i.promo_id = pr.promo_id
  LEFT JOIN zip_areas z ON o.zip = z.zip)"""

RETURN_FACT = """return_fact AS (
  SELECT r.return_id, r.order_id, r.product_id, r.return_date,
         lower(trim(r.return_reason)) AS return_reason,
         r.return_quantity, r.refund_amount, p.category, p.segment, p.size
  FROM (SELECT DISTINCT * FROM order_returns) r
  LEFT JOIN products p ON r.product_id = p.product_id)"""

ORDER_FACT = """order_fact AS (
  SELECT o.order_id, o.customer_id, o.order_date, o.order_status, o.payment_method,
         o.device_type, o.order_source,
         CAST(COALESCE(l.order_revenue, 0) AS DECIMAL(38,2)) AS order_revenue,
         CAST(COALESCE(l.order_gp, 0) AS DECIMAL(38,2)) AS order_gp,
         CAST(COALESCE(r.return_lines, 0) AS BIGINT) AS return_lines,
         CAST(COALESCE(r.refund_amount, 0) AS DECIMAL(38,2)) AS refund_amount,
         COALESCE(o.order_status = 'cancelled', false) AS cancelled,
         COALESCE(r.return_lines, 0) > 0 AS returned
  FROM order_once o
  LEFT JOIN (
    SELECT i.order_id,
           sum(i.unit_price * i.quantity) AS order_revenue,
           sum(i.unit_price * i.quantity - p.cogs * i.quantity) AS order_gp
    FROM order_items i LEFT JOIN products p ON i.product_id = p.product_id
    GROUP BY i.order_id) l ON o.order_id = l.order_id
  LEFT JOIN (
    SELECT order_id, count(*) AS return_lines, sum(refund_amount) AS refund_amount
    FROM (SELECT DISTINCT * FROM order_returns) GROUP BY order_id) r ON o.order_id = r.order_id)"""

DAILY = """daily AS (SELECT DISTINCT date, revenue, cogs FROM daily_revenue)"""

DAILY_FUNNEL = """daily_funnel AS (
  SELECT d.date, d.revenue, d.cogs,
         CAST(w.sessions AS BIGINT) AS sessions,
         CAST(w.unique_visitors AS BIGINT) AS unique_visitors,
         CAST(w.page_views AS BIGINT) AS page_views,
         CAST(COALESCE(n.orders, 0) AS BIGINT) AS orders,
         CAST(COALESCE(n.orders, 0) AS DOUBLE) / NULLIF(CAST(w.unique_visitors AS DOUBLE), 0) AS conversion_proxy,
         CAST(d.revenue AS DOUBLE) / NULLIF(CAST(COALESCE(n.orders, 0) AS DOUBLE), 0) AS aov
  FROM daily d
  LEFT JOIN (
    SELECT date, sum(sessions) AS sessions, sum(unique_visitors) AS unique_visitors,
           sum(page_views) AS page_views
    FROM (SELECT DISTINCT * FROM web_traffic) GROUP BY date) w ON d.date = w.date
  LEFT JOIN (
    SELECT order_date, count(*) AS orders FROM order_once GROUP BY order_date) n
    ON d.date = n.order_date)"""

ORDER_COHORT = """order_cohort AS (
  SELECT o.order_id, o.customer_id, o.order_date, f.first_order_date,
         CAST(year(f.first_order_date) AS INTEGER) AS cohort_year,
         CAST(year(o.order_date) AS INTEGER) AS order_year,
         CAST(12 * (year(o.order_date) - year(f.first_order_date))
              + (month(o.order_date) - month(f.first_order_date)) AS INTEGER) AS months_offset
  FROM order_once o
  JOIN (SELECT customer_id, min(order_date) AS first_order_date FROM order_once
        WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id) f
    ON o.customer_id = f.customer_id
  WHERE o.order_date IS NOT NULL)"""


def with_ctes(*ctes: str, body: str) -> str:
    """``WITH cte, cte ... body``."""
    return "WITH " + ",\n".join(ctes) + "\n" + body
