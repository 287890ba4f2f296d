"""Version, demand and retention reports as plain SQL, to cross-check the Spark jobs.

See ``sales_sql`` for the layers these statements build on.
"""

from __future__ import annotations

from cadence.plans.sales_sql import BUSINESS_DAYS_SQL, SALES_MODEL_CTES


def _with(steps: str, statement: str) -> str:
    return f"WITH {SALES_MODEL_CTES},\n{steps}\n{statement}"


ORDER_LINES_PRODUCT_VERSION_SQL = _with("""
versions AS (SELECT DISTINCT ProductID, ModifiedDate, Color, ProductCategoryName, ListPrice FROM publish_product),
line_dates AS (
  SELECT d.SalesOrderDetailID, d.ProductID, h.OrderDate, row_number() OVER () AS line_row
  FROM store_sales_order_detail d LEFT JOIN header_latest h USING (SalesOrderID)
),
ranked AS (
  SELECT l.*, v.ModifiedDate AS version_date, v.Color, v.ProductCategoryName, v.ListPrice,
         row_number() OVER (PARTITION BY line_row ORDER BY
           CASE WHEN OrderDate IS NULL OR v.ModifiedDate <= OrderDate THEN 0 ELSE 1 END,
           CASE WHEN OrderDate IS NULL OR v.ModifiedDate <= OrderDate THEN -epoch_us(v.ModifiedDate)
                ELSE epoch_us(v.ModifiedDate) END) AS place
  FROM line_dates l LEFT JOIN versions v USING (ProductID)
)""", """
SELECT SalesOrderDetailID, ProductID, OrderDate, version_date, Color, ProductCategoryName, ListPrice
FROM ranked WHERE place = 1""")

CUSTOMER_RETENTION_SQL = _with("""
active AS (
  SELECT DISTINCT CustomerID, CAST(date_trunc('month', OrderDate) AS DATE) AS month FROM header_latest WHERE OrderDate IS NOT NULL
),
placed AS (SELECT *, min(month) OVER (PARTITION BY CustomerID) AS cohort FROM active),
counted AS (
  SELECT cohort, CAST(datediff('month', cohort, month) AS INT) AS months_since, count(*) AS customers FROM placed GROUP BY ALL
)""", """
SELECT cohort, months_since, customers, customers / max(customers) FILTER (months_since = 0) OVER (PARTITION BY cohort) AS share
FROM counted""")

REVENUE_OVERCOUNT_SQL = _with("""
line_copies AS (SELECT *, row_number() OVER (PARTITION BY SalesOrderDetailID) AS line_copy FROM store_sales_order_detail),
headers AS (SELECT *, row_number() OVER (PARTITION BY SalesOrderID ORDER BY ModifiedDate DESC) AS header_copy FROM store_sales_order_header),
items AS (SELECT ProductID, row_number() OVER (PARTITION BY ProductID ORDER BY ModifiedDate DESC) AS product_copy FROM store_products)""", """
SELECT CAST(year(h.OrderDate) AS INT) AS year,
       CASE WHEN line_copy > 1 THEN 'line' WHEN header_copy > 1 THEN 'header' WHEN product_copy > 1 THEN 'product' ELSE 'none' END AS cause,
       count(*) AS line_rows,
       CAST(coalesce(sum(l.OrderQty * (l.UnitPrice - l.UnitPriceDiscount)), 0) AS DECIMAL(38,4)) AS revenue
FROM line_copies l LEFT JOIN headers h USING (SalesOrderID) LEFT JOIN items p ON l.ProductID = p.ProductID
GROUP BY ALL""")

ORDER_DATE_ESTIMATES_SQL = _with(f"""
given AS (
  SELECT SalesOrderID, arg_max(OrderDate, ModifiedDate) AS written FROM (
    SELECT SalesOrderID, coalesce(OrderDate, '') AS OrderDate, ModifiedDate FROM raw_sales_order_header) GROUP BY ALL
),
dated AS (
  SELECT h.SalesOrderID, CAST(h.OrderDate AS DATE) AS OrderDate, h.ShipDate,
         regexp_full_match(written, '[0-9]{{4}}-[0-9]{{2}}') AS vague
  FROM header_latest h JOIN given USING (SalesOrderID)
),
near AS (
  SELECT *, last_value(CASE WHEN NOT vague THEN OrderDate END IGNORE NULLS) OVER (
    ORDER BY SalesOrderID ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS near_date FROM dated
),
guessed AS (
  SELECT *, CAST(least(greatest(coalesce(near_date, OrderDate), OrderDate), last_day(OrderDate)) AS DATE) AS estimated_date
  FROM near WHERE vague
)""", f"""
SELECT SalesOrderID, OrderDate, estimated_date, {BUSINESS_DAYS_SQL('OrderDate', 'ShipDate')},
       {BUSINESS_DAYS_SQL('estimated_date', 'ShipDate')}
FROM guessed""")
