"""The sales model and its reports as plain SQL, used to cross-check the Spark jobs.

The statements run on a single-node SQL engine (DuckDB in the tests) with the
three raw files registered as views named ``products``, ``sales_order_header``
and ``sales_order_detail``.  They restate the typing, publishing and report
rules independently of the DataFrame code, so a difference between the two
points at a misread rule rather than at a shared helper.

``SALES_MODEL_CTES`` defines the layers as common table expressions; each
report statement is ``WITH <layers>, <report> SELECT ...``.
"""

from __future__ import annotations

# Missing-value tokens, as an SQL list.
_TOKENS = (
    "'', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', "
    "'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'"
)
_NUM = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def _tok(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _money(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_NUM}') THEN TRY_CAST({c} AS DECIMAL(19,4)) END"


def _double(c: str) -> str:
    v = f"TRY_CAST({c} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({c}, '{_NUM}') AND NOT isinf({v}) THEN {v} END"


def _strict_text(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '{_NUM}') "
        f"THEN CAST(trunc(CAST({c} AS DECIMAL(38,10))) AS BIGINT) "
        f"ELSE error('strict integer cast failed') END"
    )


def _flag(c: str) -> str:
    return (
        f"CASE WHEN lower({c}) = 'false' OR (regexp_full_match({c}, '{_NUM}') "
        f"AND TRY_CAST({c} AS DOUBLE) = 0) THEN false ELSE true END"
    )


def _date(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"OR regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN TRY_CAST({c} AS TIMESTAMP) "
        f"WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}') THEN TRY_CAST({c} || '-01' AS TIMESTAMP) "
        f"WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN try_strptime({c}, '%m/%d/%Y') "
        f"WHEN regexp_full_match({c}, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}') "
        f"THEN try_strptime({c}, '%Y/%m/%d') "
        f"WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN try_strptime({c}, '%Y%m%d') END"
    )


def _busdays(start: str, end: str) -> str:
    # Weekdays in [start, end) by calendar date; minus those in (end, start] when reversed.
    s = f"(CAST({start} AS DATE) - DATE '1969-12-29')"
    e = f"(CAST({end} AS DATE) - DATE '1969-12-29')"
    k = f"(CASE WHEN {e} < {s} THEN 1 ELSE 0 END)"

    def w(x: str) -> str:
        return f"(5 * CAST(floor(({x}) / 7.0) AS BIGINT) + least(((({x}) % 7) + 7) % 7, 5))"

    return f"CAST({w(f'{e} + {k}')} - {w(f'{s} + {k}')} AS DOUBLE)"


_CATEGORY_RULE = """CASE
           WHEN ProductSubCategoryName IN ('Gloves', 'Shorts', 'Socks', 'Tights', 'Vests') THEN 'Clothing'
           WHEN ProductSubCategoryName IN ('Locks', 'Lights', 'Headsets', 'Helmets', 'Pedals', 'Pumps') THEN 'Accessories'
           WHEN contains(ProductSubCategoryName, 'Frames') OR ProductSubCategoryName IN ('Wheels', 'Saddles') THEN 'Components'
           WHEN ProductSubCategoryName IN ('Caps', 'Jerseys', 'Bib-Shorts') THEN 'Clothing'
           WHEN ProductSubCategoryName IN ('Panniers', 'Bottles and Cages', 'Bike Racks', 'Cleaners',
                'Bike Stands', 'Hydration Packs', 'Fenders') THEN 'Accessories'
           WHEN ProductSubCategoryName IN ('Forks', 'Derailleurs', 'Brakes', 'Cranksets', 'Chains',
                'Bottom Brackets', 'Tires and Tubes') THEN 'Components'
         END"""


SALES_MODEL_CTES = f"""
raw_products AS (
  SELECT ProductID, {_tok('ProductName')} AS ProductName, {_tok('MakeFlag')} AS MakeFlag,
         {_tok('Color')} AS Color, {_tok('SafetyStockLevel')} AS SafetyStockLevel,
         {_tok('ReorderPoint')} AS ReorderPoint, {_tok('StandardCost')} AS StandardCost,
         {_tok('ListPrice')} AS ListPrice, {_tok('Weight')} AS Weight,
         {_tok('ProductCategoryName')} AS ProductCategoryName,
         {_tok('ProductSubCategoryName')} AS ProductSubCategoryName, ModifiedDate
  FROM products
),
raw_sales_order_header AS (
  SELECT SalesOrderID, {_tok('OrderDate')} AS OrderDate, {_tok('ShipDate')} AS ShipDate,
         {_tok('OnlineOrderFlag')} AS OnlineOrderFlag, {_tok('AccountNumber')} AS AccountNumber,
         CustomerID, {_tok('SalesPersonID')} AS SalesPersonID, {_tok('Freight')} AS Freight,
         {_tok('Comment')} AS Comment, ModifiedDate
  FROM sales_order_header
),
raw_sales_order_detail AS (
  SELECT SalesOrderID, SalesOrderDetailID,
         {_tok('CarrierTrackingNumber')} AS CarrierTrackingNumber, {_tok('OrderQty')} AS OrderQty,
         ProductID, {_tok('UnitPrice')} AS UnitPrice,
         {_tok('UnitPriceDiscount')} AS UnitPriceDiscount, ModifiedDate
  FROM sales_order_detail
),
store_products AS (
  SELECT ProductID, ProductName, {_flag('MakeFlag')} AS MakeFlag, Color,
         {_strict_text('SafetyStockLevel')} AS SafetyStockLevel,
         {_strict_text('ReorderPoint')} AS ReorderPoint,
         {_money('StandardCost')} AS StandardCost, {_money('ListPrice')} AS ListPrice,
         {_double('Weight')} AS Weight, ProductCategoryName, ProductSubCategoryName, ModifiedDate
  FROM raw_products
),
store_sales_order_header AS (
  SELECT SalesOrderID,
         CASE WHEN OrderDate IS NOT NULL AND ({_date('OrderDate')}) IS NULL
              THEN error('order date parse failed') ELSE {_date('OrderDate')} END AS OrderDate,
         {_date('ShipDate')} AS ShipDate, {_flag('OnlineOrderFlag')} AS OnlineOrderFlag,
         AccountNumber, CustomerID,
         CASE WHEN SalesPersonID IS NULL THEN NULL
              WHEN regexp_full_match(SalesPersonID, '{_NUM}')
                   AND CAST(SalesPersonID AS DECIMAL(38,10)) = trunc(CAST(SalesPersonID AS DECIMAL(38,10)))
              THEN CAST(CAST(SalesPersonID AS DECIMAL(38,10)) AS BIGINT)
              ELSE error('nullable integer cast failed') END AS SalesPersonID,
         {_money('Freight')} AS Freight, Comment, ModifiedDate
  FROM raw_sales_order_header
),
store_sales_order_detail AS (
  SELECT SalesOrderID, SalesOrderDetailID, CarrierTrackingNumber,
         {_strict_text('OrderQty')} AS OrderQty, ProductID,
         {_money('UnitPrice')} AS UnitPrice, {_money('UnitPriceDiscount')} AS UnitPriceDiscount,
         ModifiedDate
  FROM raw_sales_order_detail
),
publish_product AS (
  SELECT ProductID, ProductName, MakeFlag, coalesce(Color, 'N/A') AS Color,
         SafetyStockLevel, ReorderPoint, StandardCost, ListPrice, Weight,
         coalesce(ProductCategoryName, {_CATEGORY_RULE}) AS ProductCategoryName,
         ProductSubCategoryName, ModifiedDate
  FROM store_products
),
publish_orders AS (
  SELECT d.SalesOrderID, d.SalesOrderDetailID, d.CarrierTrackingNumber, d.OrderQty, d.ProductID,
         d.UnitPrice, d.UnitPriceDiscount, d.ModifiedDate,
         h.OrderDate, h.ShipDate, h.OnlineOrderFlag, h.AccountNumber, h.CustomerID,
         h.SalesPersonID, h.Freight AS TotalOrderFreight, h.Comment,
         h.ModifiedDate AS ModifiedDate_header,
         {_busdays('h.OrderDate', 'h.ShipDate')} AS LeadTimeInBusinessDays,
         CAST(d.OrderQty * (d.UnitPrice - d.UnitPriceDiscount) AS DECIMAL(38,4)) AS TotalLineExtendedPrice
  FROM store_sales_order_detail d LEFT JOIN store_sales_order_header h ON d.SalesOrderID = h.SalesOrderID
),
header_latest AS (
  SELECT DISTINCT h.* FROM store_sales_order_header h
  JOIN (SELECT SalesOrderID, max(ModifiedDate) AS m FROM store_sales_order_header GROUP BY 1) x
    ON h.SalesOrderID = x.SalesOrderID AND h.ModifiedDate = x.m
),
product_latest AS (
  SELECT DISTINCT p.* FROM publish_product p
  JOIN (SELECT ProductID, max(ModifiedDate) AS m FROM publish_product GROUP BY 1) x
    ON p.ProductID = x.ProductID AND p.ModifiedDate = x.m
),
lines AS (
  SELECT o.*, CAST(year(o.OrderDate) AS INTEGER) AS year FROM publish_orders o
),
lines_product AS (
  SELECT l.*, p.Color, p.ProductCategoryName, p.StandardCost
  FROM lines l LEFT JOIN publish_product p ON l.ProductID = p.ProductID
)
"""


def _with(body: str) -> str:
    return f"WITH {SALES_MODEL_CTES}\n{body}"


BUSINESS_DAYS_SQL = _busdays

STORE_PRODUCTS_SQL = _with("SELECT * FROM store_products")
STORE_SALES_ORDER_HEADER_SQL = _with("SELECT * FROM store_sales_order_header")
STORE_SALES_ORDER_DETAIL_SQL = _with("SELECT * FROM store_sales_order_detail")
PUBLISH_PRODUCT_SQL = _with("SELECT * FROM publish_product")
PUBLISH_ORDERS_SQL = _with("SELECT * FROM publish_orders")
HEADER_LATEST_VERSION_SQL = _with("SELECT * FROM header_latest")
PRODUCT_LATEST_VERSION_SQL = _with("SELECT * FROM product_latest")

TOP_COLOUR_BY_YEAR_SQL = _with("""
, agg AS (
  SELECT year, Color, coalesce(sum(TotalLineExtendedPrice), 0) AS revenue
  FROM lines_product WHERE year IS NOT NULL GROUP BY year, Color
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY revenue DESC, Color ASC NULLS LAST) AS rn
  FROM agg
)
SELECT year, Color, CAST(revenue AS DOUBLE) AS revenue FROM ranked WHERE rn = 1 ORDER BY year
""")

AVG_LEAD_TIME_BY_CATEGORY_SQL = _with("""
SELECT ProductCategoryName, avg(LeadTimeInBusinessDays) AS average_lead_time
FROM lines_product GROUP BY ProductCategoryName ORDER BY ProductCategoryName NULLS LAST
""")

REVENUE_BY_YEAR_COLOUR_SQL = _with("""
SELECT year, Color, CAST(coalesce(sum(TotalLineExtendedPrice), 0) AS DECIMAL(38,4)) AS revenue,
       count(*) AS line_rows
FROM lines_product GROUP BY year, Color
""")

REVENUE_BY_YEAR_CATEGORY_SQL = _with("""
SELECT year, ProductCategoryName,
       CAST(coalesce(sum(TotalLineExtendedPrice), 0) AS DECIMAL(38,4)) AS revenue,
       CAST(sum(OrderQty) AS BIGINT) AS units, count(*) AS line_rows
FROM lines_product GROUP BY year, ProductCategoryName
""")

COLOUR_REVENUE_SHARE_SQL = _with("""
, agg AS (
  SELECT year, Color, CAST(coalesce(sum(TotalLineExtendedPrice), 0) AS DECIMAL(38,4)) AS revenue
  FROM lines_product WHERE year IS NOT NULL GROUP BY year, Color
)
SELECT year, Color, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY year) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY year) AS DOUBLE) END AS share
FROM agg
""")

COLOUR_REVENUE_YOY_SQL = _with("""
, agg AS (
  SELECT year, Color, CAST(coalesce(sum(TotalLineExtendedPrice), 0) AS DECIMAL(38,4)) AS revenue
  FROM lines_product WHERE year IS NOT NULL GROUP BY year, Color
)
SELECT a.year, a.Color, a.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue <> 0 THEN CAST(a.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) - 1 END AS growth
FROM agg a LEFT JOIN agg p ON p.year = a.year - 1 AND p.Color IS NOT DISTINCT FROM a.Color
""")

DISCOUNT_BY_CATEGORY_SQL = _with("""
SELECT year, ProductCategoryName,
       CAST(coalesce(sum(OrderQty * UnitPriceDiscount), 0) AS DECIMAL(38,4)) AS discount,
       count(*) FILTER (WHERE UnitPriceDiscount > 0) AS discounted_lines,
       CAST(coalesce(sum(TotalLineExtendedPrice), 0) AS DECIMAL(38,4)) AS revenue
FROM lines_product GROUP BY year, ProductCategoryName
""")

MARGIN_BY_CATEGORY_SQL = _with("""
, c AS (
  SELECT *, TotalLineExtendedPrice IS NOT NULL AND StandardCost IS NOT NULL AS costed FROM lines_product
), agg AS (
  SELECT ProductCategoryName,
         CAST(coalesce(sum(TotalLineExtendedPrice), 0) AS DECIMAL(38,4)) AS revenue,
         count(*) FILTER (WHERE costed) AS costed_lines,
         CAST(coalesce(sum(TotalLineExtendedPrice) FILTER (WHERE costed), 0) AS DECIMAL(38,4)) AS costed_revenue,
         CAST(coalesce(sum(OrderQty * StandardCost) FILTER (WHERE costed), 0) AS DECIMAL(38,4)) AS cost
  FROM c GROUP BY ProductCategoryName
)
SELECT *, CAST(costed_revenue - cost AS DECIMAL(38,4)) AS margin FROM agg
""")

LEAD_TIME_BY_YEAR_CATEGORY_SQL = _with("""
SELECT year, ProductCategoryName, avg(LeadTimeInBusinessDays) AS average_lead_time,
       count(LeadTimeInBusinessDays) AS lead_lines, count(*) AS line_rows
FROM lines_product GROUP BY year, ProductCategoryName
""")

LEAD_TIME_HISTOGRAM_SQL = _with("""
SELECT ProductCategoryName, LeadTimeInBusinessDays AS lead_days, count(*) AS line_rows
FROM lines_product GROUP BY 1, 2
""")

MEDIAN_LEAD_TIME_BY_CATEGORY_SQL = _with("""
SELECT ProductCategoryName, CAST(median(LeadTimeInBusinessDays) AS DOUBLE) AS median_lead_time,
       count(LeadTimeInBusinessDays) AS lead_lines
FROM lines_product GROUP BY 1
""")

REVENUE_CUBE_SQL = _with("""
SELECT year, ProductCategoryName, Color,
       CAST(grouping(year, ProductCategoryName, Color) AS INTEGER) AS level,
       CAST(coalesce(sum(TotalLineExtendedPrice), 0) AS DECIMAL(38,4)) AS revenue,
       count(*) AS line_rows
FROM lines_product GROUP BY CUBE (year, ProductCategoryName, Color)
""")

PRODUCT_SALES_SUMMARY_SQL = _with("""
SELECT ProductID, count(*) AS line_rows, CAST(sum(OrderQty) AS BIGINT) AS units,
       CAST(coalesce(sum(TotalLineExtendedPrice), 0) AS DECIMAL(38,4)) AS revenue,
       count(DISTINCT SalesOrderID) AS orders, min(OrderDate) AS first_order, max(OrderDate) AS last_order
FROM lines GROUP BY ProductID
""")

ORDER_TOTALS_SQL = _with("""
SELECT SalesOrderID, count(*) AS line_rows, CAST(sum(OrderQty) AS BIGINT) AS units,
       CAST(coalesce(sum(TotalLineExtendedPrice), 0) AS DECIMAL(38,4)) AS revenue,
       max(TotalOrderFreight) AS freight
FROM lines GROUP BY SalesOrderID
""")

REVENUE_BY_MONTH_SQL = _with("""
SELECT CAST(date_trunc('month', OrderDate) AS DATE) AS month,
       CAST(coalesce(sum(TotalLineExtendedPrice), 0) AS DECIMAL(38,4)) AS revenue,
       count(*) AS line_rows, count(DISTINCT SalesOrderID) AS orders
FROM lines GROUP BY 1
""")

MONTHLY_RUNNING_REVENUE_SQL = _with("""
, m AS (
  SELECT CAST(date_trunc('month', OrderDate) AS DATE) AS month,
         CAST(coalesce(sum(TotalLineExtendedPrice), 0) AS DECIMAL(38,4)) AS revenue
  FROM lines WHERE OrderDate IS NOT NULL GROUP BY 1
)
SELECT month, revenue,
       CAST(sum(revenue) OVER (PARTITION BY year(month) ORDER BY month) AS DECIMAL(38,4)) AS ytd_revenue
FROM m
""")

ONLINE_REVENUE_BY_YEAR_SQL = _with("""
SELECT year, OnlineOrderFlag, CAST(coalesce(sum(TotalLineExtendedPrice), 0) AS DECIMAL(38,4)) AS revenue,
       count(DISTINCT SalesOrderID) AS orders, count(*) AS line_rows
FROM lines GROUP BY 1, 2
""")

REVENUE_BY_SALESPERSON_YEAR_SQL = _with("""
SELECT SalesPersonID, year, CAST(coalesce(sum(TotalLineExtendedPrice), 0) AS DECIMAL(38,4)) AS revenue,
       count(DISTINCT SalesOrderID) AS orders
FROM lines GROUP BY 1, 2
""")

TOP_PRODUCT_BY_YEAR_SQL = _with("""
, agg AS (
  SELECT year, ProductID, CAST(coalesce(sum(TotalLineExtendedPrice), 0) AS DECIMAL(38,4)) AS revenue
  FROM lines WHERE year IS NOT NULL GROUP BY 1, 2
)
SELECT year, ProductID, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY revenue DESC, ProductID) AS rn FROM agg
) WHERE rn = 1
""")

TOP_CUSTOMERS_BY_YEAR_SQL = _with("""
, agg AS (
  SELECT year, CustomerID, CAST(coalesce(sum(TotalLineExtendedPrice), 0) AS DECIMAL(38,4)) AS revenue
  FROM lines WHERE year IS NOT NULL AND CustomerID IS NOT NULL GROUP BY 1, 2
)
SELECT year, CAST(rn AS INTEGER) AS rank, CustomerID, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY revenue DESC, CustomerID) AS rn FROM agg
) WHERE rn <= 10
""")

ORDER_LEAD_TIMES_SQL = _with(f"""
SELECT SalesOrderID, OrderDate, ShipDate, {_busdays('OrderDate', 'ShipDate')} AS lead_days
FROM store_sales_order_header
""")

DISTINCT_CUSTOMERS_BY_YEAR_SQL = _with("""
SELECT CAST(year(OrderDate) AS INTEGER) AS year, count(DISTINCT CustomerID) AS customers,
       count(*) AS orders
FROM header_latest GROUP BY 1
""")

FREIGHT_BY_YEAR_SQL = _with("""
SELECT CAST(year(OrderDate) AS INTEGER) AS year, count(*) AS orders,
       CAST(coalesce(sum(Freight), 0) AS DECIMAL(38,4)) AS freight,
       CAST(avg(Freight) AS DOUBLE) AS avg_freight
FROM header_latest GROUP BY 1
""")

REVERSED_SHIPMENTS_SQL = _with("""
, a AS (
  SELECT CAST(year(OrderDate) AS INTEGER) AS year, count(*) AS orders,
         count(*) FILTER (WHERE ShipDate IS NULL) AS no_ship_date,
         count(*) FILTER (WHERE CAST(ShipDate AS DATE) < CAST(OrderDate AS DATE)) AS reversed,
         count(*) FILTER (WHERE CAST(ShipDate AS DATE) = CAST(OrderDate AS DATE)) AS same_day
  FROM header_latest GROUP BY 1
)
SELECT *, CASE WHEN orders - no_ship_date <> 0
               THEN CAST(reversed AS DOUBLE) / (orders - no_ship_date) END AS reversed_share
FROM a
""")

SHIP_WEEKDAY_COUNTS_SQL = _with("""
SELECT dayname(ShipDate) AS weekday, count(*) AS orders FROM header_latest GROUP BY 1
""")

NEW_CUSTOMERS_BY_MONTH_SQL = _with("""
SELECT month, count(*) AS new_customers FROM (
  SELECT CustomerID, CAST(date_trunc('month', min(OrderDate)) AS DATE) AS month
  FROM header_latest WHERE OrderDate IS NOT NULL GROUP BY 1
) GROUP BY 1
""")

CUSTOMER_ORDER_INTERVALS_SQL = _with(f"""
, o AS (
  SELECT CustomerID, SalesOrderID, OrderDate,
         lag(SalesOrderID) OVER w AS prev_order, lag(OrderDate) OVER w AS prev_date
  FROM header_latest WHERE OrderDate IS NOT NULL
  WINDOW w AS (PARTITION BY CustomerID ORDER BY OrderDate, SalesOrderID)
)
SELECT CustomerID, SalesOrderID, OrderDate, prev_order,
       {_busdays('prev_date', 'OrderDate')} AS gap_days
FROM o
""")

ACCOUNT_CONFLICTS_SQL = _with("""
, p AS (
  SELECT CustomerID, AccountNumber, count(*) AS order_rows
  FROM raw_sales_order_header WHERE AccountNumber IS NOT NULL GROUP BY 1, 2
)
SELECT * FROM p WHERE CustomerID IN (SELECT CustomerID FROM p GROUP BY 1 HAVING count(*) >= 2)
""")

ORDER_LINE_PROFILE_SQL = _with("""
, l AS (
  SELECT SalesOrderID, count(DISTINCT SalesOrderDetailID) AS lines
  FROM store_sales_order_detail GROUP BY 1
)
SELECT h.OnlineOrderFlag, CAST(coalesce(l.lines, 0) AS BIGINT) AS lines, count(*) AS orders
FROM header_latest h LEFT JOIN l ON h.SalesOrderID = l.SalesOrderID GROUP BY 1, 2
""")

LATE_LINE_REPORT_SQL = _with("""
, j AS (
  SELECT CAST(date_trunc('month', h.OrderDate) AS DATE) AS month,
         CAST(d.ModifiedDate AS DATE) - CAST(h.OrderDate AS DATE) AS lag_days
  FROM store_sales_order_detail d JOIN header_latest h ON d.SalesOrderID = h.SalesOrderID
  WHERE h.OrderDate IS NOT NULL
)
SELECT month, count(*) AS line_rows, count(*) FILTER (WHERE lag_days > 30) AS late_lines,
       CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM j GROUP BY 1
""")

CATEGORY_FILL_AUDIT_SQL = _with(f"""
, r AS (SELECT *, {_CATEGORY_RULE} AS derived FROM raw_products)
SELECT CASE WHEN ProductCategoryName IS NOT NULL THEN 'given'
            WHEN derived IS NOT NULL THEN 'rule' ELSE 'missing' END AS source,
       coalesce(ProductCategoryName, derived) AS ProductCategoryName, ProductSubCategoryName,
       count(*) AS product_rows
FROM r GROUP BY 1, 2, 3
""")

COLOUR_VARIANTS_SQL = _with(r"""
, s AS (
  SELECT Color, count(*) AS product_rows,
         lower(regexp_replace(Color, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS colour_form
  FROM raw_products WHERE Color IS NOT NULL GROUP BY Color
)
SELECT colour_form, Color, product_rows FROM s
WHERE colour_form IN (SELECT colour_form FROM s GROUP BY 1 HAVING count(*) >= 2)
""")

LIST_PRICE_EXCEPTIONS_SQL = _with("""
SELECT d.SalesOrderDetailID, d.ProductID, d.UnitPrice, p.ListPrice,
       CAST(d.UnitPrice - p.ListPrice AS DECIMAL(20,4)) AS excess
FROM store_sales_order_detail d JOIN product_latest p ON d.ProductID = p.ProductID
WHERE d.UnitPrice > p.ListPrice
""")

ORPHAN_LINES_SQL = _with("""
SELECT SalesOrderDetailID, SalesOrderID, ProductID,
       SalesOrderID NOT IN (SELECT SalesOrderID FROM sales_order_header) AS missing_order,
       ProductID NOT IN (SELECT ProductID FROM products) AS missing_product
FROM sales_order_detail
WHERE SalesOrderID NOT IN (SELECT SalesOrderID FROM sales_order_header)
   OR ProductID NOT IN (SELECT ProductID FROM products)
""")

def _duplicate_keys_sql() -> str:
    parts = []
    for table, key in (
        ("products", "ProductID"),
        ("sales_order_header", "SalesOrderID"),
        ("sales_order_detail", "SalesOrderDetailID"),
    ):
        parts.append(
            f"SELECT '{table}' AS table_name, {key} AS key_value, CAST(sum(n) AS BIGINT) AS row_count, "
            f"count(*) AS distinct_rows FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL) "
            f"GROUP BY {key} HAVING sum(n) >= 2"
        )
    return "\nUNION ALL\n".join(parts)


DUPLICATE_KEYS_SQL = _duplicate_keys_sql()

_RAW_COLUMNS = {
    "products": ("ProductID", "ProductName", "MakeFlag", "Color", "SafetyStockLevel",
                 "ReorderPoint", "StandardCost", "ListPrice", "Weight", "ProductCategoryName",
                 "ProductSubCategoryName", "ModifiedDate"),
    "sales_order_header": ("SalesOrderID", "OrderDate", "ShipDate", "OnlineOrderFlag",
                           "AccountNumber", "CustomerID", "SalesPersonID", "Freight", "Comment",
                           "ModifiedDate"),
    "sales_order_detail": ("SalesOrderID", "SalesOrderDetailID", "CarrierTrackingNumber",
                           "OrderQty", "ProductID", "UnitPrice", "UnitPriceDiscount",
                           "ModifiedDate"),
}
_TYPED = {"ProductID": "BIGINT", "SalesOrderID": "BIGINT", "SalesOrderDetailID": "BIGINT",
          "CustomerID": "BIGINT", "ModifiedDate": "TIMESTAMP_NTZ"}


def _missing_token_counts_sql() -> str:
    parts = []
    for table, cols in _RAW_COLUMNS.items():
        for c in cols:
            tok = "0" if c in _TYPED else f"count(*) FILTER (WHERE {c} IN ({_TOKENS}))"
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, CAST({tok} AS BIGINT) AS token_count, "
                f"count(*) - count(*) FILTER (WHERE {c} IS NULL) - CAST({tok} AS BIGINT) AS value_count "
                f"FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


MISSING_TOKEN_COUNTS_SQL = _missing_token_counts_sql()


def _raw_column_types_sql() -> str:
    parts = []
    for table, cols in _RAW_COLUMNS.items():
        for c in cols:
            if c in _TYPED:
                kind = f"'{_TYPED[c]}'"
            else:
                kind = (
                    f"CASE WHEN count({c}) = 0 THEN 'DOUBLE' "
                    f"WHEN bool_and(regexp_full_match({c}, '[+-]?[0-9]+')) THEN 'BIGINT' "
                    f"WHEN bool_and(regexp_full_match({c}, '{_NUM}')) THEN 'DOUBLE' "
                    f"WHEN bool_and({c} IN ('True', 'TRUE', 'true', 'False', 'FALSE', 'false')) THEN 'BOOLEAN' "
                    f"ELSE 'STRING' END"
                )
            source = "" if c in _TYPED else f" FROM raw_{table}"
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, {kind} AS inferred_type{source}"
            )
    return _with("\nUNION ALL\n".join(parts))


RAW_COLUMN_TYPES_SQL = _raw_column_types_sql()

_REJECT_RULES = {
    "products": {"SafetyStockLevel": "strict", "ReorderPoint": "strict",
                 "StandardCost": "money", "ListPrice": "money", "Weight": "measure"},
    "sales_order_header": {"OrderDate": "order_date", "ShipDate": "ship_date",
                           "SalesPersonID": "nullable", "Freight": "money"},
    "sales_order_detail": {"OrderQty": "strict", "UnitPrice": "money",
                           "UnitPriceDiscount": "money"},
}


def _cast_rejects_sql() -> str:
    parts = []
    for table, rules in _REJECT_RULES.items():
        for c, rule in rules.items():
            if rule == "strict":
                cond = f"{c} IS NULL OR NOT regexp_full_match({c}, '{_NUM}')"
                outcome = "'fail'"
            elif rule == "nullable":
                cond = (
                    f"{c} IS NOT NULL AND NOT (regexp_full_match({c}, '{_NUM}') AND "
                    f"TRY_CAST({c} AS DECIMAL(38,10)) = trunc(TRY_CAST({c} AS DECIMAL(38,10))))"
                )
                outcome = "'fail'"
            elif rule in ("order_date", "ship_date"):
                cond = f"{c} IS NOT NULL AND ({_date(c)}) IS NULL"
                outcome = "'fail'" if rule == "order_date" else "'null'"
            elif rule == "money":
                cond = f"{c} IS NOT NULL AND ({_money(c)}) IS NULL"
                outcome = "'null'"
            else:
                cond = f"{c} IS NOT NULL AND ({_double(c)}) IS NULL"
                outcome = "'null'"
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, {c} AS raw_value, "
                f"{outcome} AS outcome, count(*) AS rejects FROM raw_{table} WHERE {cond} GROUP BY {c}"
            )
    return _with("\nUNION ALL\n".join(parts))


CAST_REJECTS_SQL = _cast_rejects_sql()


def _date_kind(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL THEN 'null' "
        f"WHEN ({_date(c)}) IS NULL THEN 'invalid' "
        f"WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN 'date' "
        f"WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN 'datetime' "
        f"WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}') THEN 'year_month' "
        f"WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN 'month_day_year' "
        f"ELSE 'other' END"
    )


ORDER_DATE_FORMATS_SQL = _with(f"""
SELECT 'OrderDate' AS column_name, {_date_kind('OrderDate')} AS format, count(*) AS row_count
FROM raw_sales_order_header GROUP BY 2
UNION ALL
SELECT 'ShipDate' AS column_name, {_date_kind('ShipDate')} AS format, count(*) AS row_count
FROM raw_sales_order_header GROUP BY 2
""")

RAW_INGEST_SQL = """
SELECT 'raw_products' AS table_name, count(*) AS row_count FROM products
UNION ALL SELECT 'raw_sales_order_header', count(*) FROM sales_order_header
UNION ALL SELECT 'raw_sales_order_detail', count(*) FROM sales_order_detail
"""

STORE_TABLES_SQL = """
SELECT 'store_products' AS table_name, count(*) AS row_count FROM products
UNION ALL SELECT 'store_sales_order_header', count(*) FROM sales_order_header
UNION ALL SELECT 'store_sales_order_detail', count(*) FROM sales_order_detail
"""

SALES_REFRESH_SQL = """
SELECT 'raw_products' AS table_name, count(*) AS row_count FROM products
UNION ALL SELECT 'raw_sales_order_header', count(*) FROM sales_order_header
UNION ALL SELECT 'raw_sales_order_detail', count(*) FROM sales_order_detail
UNION ALL SELECT 'store_products', count(*) FROM products
UNION ALL SELECT 'store_sales_order_header', count(*) FROM sales_order_header
UNION ALL SELECT 'store_sales_order_detail', count(*) FROM sales_order_detail
UNION ALL SELECT 'publish_product', count(*) FROM products
UNION ALL SELECT 'publish_orders', count(*)
  FROM sales_order_detail d LEFT JOIN sales_order_header h ON d.SalesOrderID = h.SalesOrderID
"""

TABLE_APPEND_PADDED_SQL = _with("""
SELECT SalesOrderID, OrderDate, ShipDate, OnlineOrderFlag, AccountNumber, CustomerID,
       SalesPersonID, Freight,
       CASE WHEN OrderDate < TIMESTAMP '2023-01-01 00:00:00' THEN Comment END AS Comment,
       ModifiedDate
FROM store_sales_order_header
""")

PUBLISH_ORDERS_MERGE_SQL = _with(f"""
, l AS (SELECT DISTINCT * FROM store_sales_order_detail)
SELECT l.SalesOrderID, l.SalesOrderDetailID, l.CarrierTrackingNumber, l.OrderQty, l.ProductID,
       l.UnitPrice, l.UnitPriceDiscount, l.ModifiedDate,
       h.OrderDate, h.ShipDate, h.OnlineOrderFlag, h.AccountNumber, h.CustomerID,
       h.SalesPersonID, h.Freight AS TotalOrderFreight, h.Comment,
       h.ModifiedDate AS ModifiedDate_header,
       {_busdays('h.OrderDate', 'h.ShipDate')} AS LeadTimeInBusinessDays,
       CAST(l.OrderQty * (l.UnitPrice - l.UnitPriceDiscount) AS DECIMAL(38,4)) AS TotalLineExtendedPrice
FROM l LEFT JOIN header_latest h ON l.SalesOrderID = h.SalesOrderID
""")

REPORT_CSV_EXPORT_SQL = _with("""
, agg AS (
  SELECT year, Color, coalesce(sum(TotalLineExtendedPrice), 0) AS revenue
  FROM lines_product WHERE year IS NOT NULL GROUP BY year, Color
), top AS (
  SELECT year, Color, CAST(revenue AS DOUBLE) AS revenue,
         row_number() OVER (PARTITION BY year ORDER BY revenue DESC, Color ASC NULLS LAST) AS rn
  FROM agg
), colour AS (
  SELECT 'colour_revenue' AS report, CAST(row_number() OVER (ORDER BY year) AS INTEGER) AS line_no,
         CAST(year AS VARCHAR) AS field_1, Color AS field_2, CAST(revenue AS VARCHAR) AS field_3
  FROM top WHERE rn = 1
), lead AS (
  SELECT ProductCategoryName, avg(LeadTimeInBusinessDays) AS average_lead_time
  FROM lines_product GROUP BY 1
)
SELECT * FROM colour
UNION ALL
SELECT 'average_lead', CAST(row_number() OVER (ORDER BY ProductCategoryName NULLS LAST) AS INTEGER),
       ProductCategoryName, CAST(average_lead_time AS VARCHAR), NULL
FROM lead
""")

CO_PURCHASED_PRODUCTS_SQL = """
WITH inc AS (SELECT DISTINCT SalesOrderID, ProductID FROM sales_order_detail),
pairs AS (
  SELECT a.ProductID AS product_a, b.ProductID AS product_b, count(*) AS orders_together
  FROM inc a JOIN inc b ON a.SalesOrderID = b.SalesOrderID AND a.ProductID < b.ProductID
  GROUP BY 1, 2
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY orders_together DESC, product_a, product_b) AS INTEGER) AS rank,
         product_a, product_b, orders_together
  FROM pairs
) WHERE rank <= 100
"""

ORDER_LEAD_TIME_BY_CUSTOMER_SQL = _with(f"""
, o AS (SELECT CustomerID, {_busdays('OrderDate', 'ShipDate')} AS lead_days FROM header_latest)
SELECT CustomerID, count(*) AS orders, count(lead_days) AS lead_orders,
       avg(lead_days) AS average_lead_days, CAST(median(lead_days) AS DOUBLE) AS median_lead_days
FROM o GROUP BY CustomerID
""")
