"""Independent SQL statements (DuckDB dialect) of what the sales views return.

Each constant computes one view directly from the five feed tables, registered
under their own names.  The tests run them next to the Spark jobs and compare
results; they restate the rules (parsing, joins, recoding, de-duplication)
independently of the DataFrame code.
"""

# Typed and conformed lines of the three regional feeds, shared by the views below.
CONFORMED_LINES_CTE = r"""
ind_o AS (
  SELECT order_id AS ORDER_ID, CAST(strptime(order_date, '%d-%m-%Y') AS DATE) AS ORDER_DATE,
         state AS STATE, city AS CITY
  FROM india_orders),
ind_d AS (
  SELECT order_id AS ORDER_ID,
         CAST(replace(amount, ',', '') AS DECIMAL(38,0)) AS AMOUNT,
         CAST(replace(profit, ',', '') AS DECIMAL(38,0)) AS PROFIT,
         CAST(quantity AS DECIMAL(38,0)) AS QUANTITY,
         category AS CATEGORY, sub_category AS SUB_CATEGORY
  FROM india_order_details),
india AS (
  SELECT o.ORDER_ID, CAST(o.ORDER_DATE AS TIMESTAMP) AS ORDER_DATE, 'INDIA' AS COUNTRY,
         o.STATE, o.CITY, d.CATEGORY, d.SUB_CATEGORY,
         CAST(NULL AS VARCHAR) AS PRODUCT_ID, CAST(NULL AS VARCHAR) AS PRODUCT_NAME,
         d.QUANTITY, d.AMOUNT AS SALES_AMOUNT, d.PROFIT
  FROM ind_o o JOIN ind_d d ON o.ORDER_ID = d.ORDER_ID),
usa AS (
  SELECT order_id AS ORDER_ID, CAST(order_date AS TIMESTAMP) AS ORDER_DATE, country AS COUNTRY,
         state AS STATE, city AS CITY, category AS CATEGORY, sub_category AS SUB_CATEGORY,
         product_id AS PRODUCT_ID, product_name AS PRODUCT_NAME,
         CASE WHEN regexp_full_match(replace(quantity, ',', ''), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(replace(quantity, ',', '') AS DECIMAL(38,0)) END AS QUANTITY,
         CASE WHEN regexp_full_match(replace(sales, ',', ''), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(replace(sales, ',', '') AS DECIMAL(38,0)) END AS SALES_AMOUNT,
         CASE WHEN regexp_full_match(replace(profit, ',', ''), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(replace(profit, ',', '') AS DECIMAL(38,0)) END AS PROFIT
  FROM usa_orders),
uk_split AS (
  SELECT line_id,
         regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1) AS f
  FROM uk_invoice_lines
  WHERE regexp_full_match(line, '(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*)){7}')),
uk_land AS (
  SELECT line_id,
         list_transform(f, lambda x: CASE WHEN starts_with(x, '"')
                                     THEN replace(substr(x, 2, length(x) - 2), '""', '"')
                                     WHEN x = '' THEN NULL ELSE x END) AS v
  FROM uk_split),
raw_uk AS (
  SELECT line_id AS LINE_ID, v[1] AS ORDER_ID, v[2] AS PRODUCT_ID, v[3] AS PRODUCT_DESCRIPTION,
         CASE WHEN regexp_full_match(v[4], '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(v[4] AS DECIMAL(38,0)) END AS QUANTITY,
         CAST(strptime(v[5], '%m/%d/%Y %H:%M') AS TIMESTAMP) AS ORDER_DATE,
         CASE WHEN regexp_full_match(replace(v[6], ',', ''), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(replace(v[6], ',', '') AS DECIMAL(38,0)) END AS UNIT_PRICE,
         v[7] AS CUSTOMER_ID, v[8] AS COUNTRY
  FROM uk_land),
uk AS (
  SELECT ORDER_ID, ORDER_DATE, COUNTRY, CAST(NULL AS VARCHAR) AS STATE, CAST(NULL AS VARCHAR) AS CITY,
         CAST(NULL AS VARCHAR) AS CATEGORY, CAST(NULL AS VARCHAR) AS SUB_CATEGORY,
         PRODUCT_ID, PRODUCT_DESCRIPTION AS PRODUCT_NAME, QUANTITY,
         CAST(QUANTITY * UNIT_PRICE AS DECIMAL(38,0)) AS SALES_AMOUNT,
         CAST(NULL AS DECIMAL(38,0)) AS PROFIT
  FROM raw_uk),
uk_lines AS (
  SELECT *, CAST(QUANTITY * UNIT_PRICE AS DECIMAL(38,0)) AS SALES_AMOUNT,
         coalesce(starts_with(ORDER_ID, 'C'), false) AS IS_RETURN
  FROM (SELECT DISTINCT * EXCLUDE (LINE_ID) FROM raw_uk)),
raw_usa AS (
  SELECT CAST(row_id AS DECIMAL(38,0)) AS ROW_ID, order_id AS ORDER_ID, order_date AS ORDER_DATE,
         ship_date AS SHIP_DATE, ship_mode AS SHIP_MODE, customer_id AS CUSTOMER_ID,
         country AS COUNTRY, city AS CITY, state AS STATE, postal_code AS POSTAL_CODE,
         region AS REGION, product_id AS PRODUCT_ID, category AS CATEGORY,
         sub_category AS SUB_CATEGORY, product_name AS PRODUCT_NAME,
         CASE WHEN regexp_full_match(replace(sales, ',', ''), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(replace(sales, ',', '') AS DECIMAL(38,0)) END AS SALES,
         CASE WHEN regexp_full_match(replace(quantity, ',', ''), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(replace(quantity, ',', '') AS DECIMAL(38,0)) END AS QUANTITY,
         CASE WHEN regexp_full_match(replace(discount, ',', ''), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(replace(discount, ',', '') AS DECIMAL(38,0)) END AS DISCOUNT,
         CASE WHEN regexp_full_match(replace(profit, ',', ''), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(replace(profit, ',', '') AS DECIMAL(38,0)) END AS PROFIT
  FROM usa_orders),
targets AS (
  SELECT ORDER_MONTH, CATEGORY, TARGET_AMOUNT, TARGET_DATE,
         CAST(year(TARGET_DATE) AS INTEGER) AS YEAR, CAST(month(TARGET_DATE) AS INTEGER) AS MONTH
  FROM (
    SELECT order_month AS ORDER_MONTH, category AS CATEGORY,
           CAST(replace(target, ',', '') AS DECIMAL(38,0)) AS TARGET_AMOUNT,
           CASE WHEN regexp_full_match(order_month, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{2}')
                THEN make_date(CAST(right(order_month, 2) AS INTEGER)
                               + CASE WHEN CAST(right(order_month, 2) AS INTEGER) >= 70 THEN 1900 ELSE 2000 END,
                               list_position(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun',
                                              'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'], left(order_month, 3)),
                               1) END AS TARGET_DATE
    FROM india_sales_targets)),
fact AS (
  SELECT DISTINCT * FROM (SELECT * FROM india UNION ALL SELECT * FROM usa UNION ALL SELECT * FROM uk)),
std AS (
  SELECT ORDER_ID, ORDER_DATE,
         CASE COUNTRY WHEN 'USA' THEN 'United States' WHEN 'EIRE' THEN 'Ireland'
                      WHEN 'Unspecified' THEN 'Unknown' WHEN 'European Community' THEN 'Europe'
                      ELSE COUNTRY END AS COUNTRY,
         STATE, CITY, CATEGORY, SUB_CATEGORY, PRODUCT_ID, PRODUCT_NAME, QUANTITY, SALES_AMOUNT, PROFIT
  FROM fact),
trend AS (
  SELECT CAST(year(ORDER_DATE) AS INTEGER) AS YEAR, CAST(month(ORDER_DATE) AS INTEGER) AS MONTH, COUNTRY,
         CAST(sum(SALES_AMOUNT) AS DECIMAL(38,0)) AS TOTAL_SALES,
         CAST(sum(QUANTITY) AS DECIMAL(38,0)) AS TOTAL_QUANTITY,
         CAST(sum(PROFIT) AS DECIMAL(38,0)) AS TOTAL_PROFIT
  FROM std GROUP BY ALL),
products AS (
  SELECT *, CAST(row_number() OVER (
           PARTITION BY COUNTRY
           ORDER BY TOTAL_SALES DESC NULLS FIRST, PRODUCT_ID ASC NULLS LAST, PRODUCT_NAME ASC NULLS LAST)
         AS INTEGER) AS PRODUCT_RANK
  FROM (SELECT COUNTRY, PRODUCT_ID, PRODUCT_NAME,
               CAST(sum(SALES_AMOUNT) AS DECIMAL(38,0)) AS TOTAL_SALES,
               CAST(sum(QUANTITY) AS DECIMAL(38,0)) AS TOTAL_QUANTITY,
               CAST(sum(PROFIT) AS DECIMAL(38,0)) AS TOTAL_PROFIT
        FROM std GROUP BY ALL)),
activity AS (
  SELECT a.CUSTOMER_ID, a.MONTH_START, f.COHORT_MONTH
  FROM (SELECT DISTINCT CUSTOMER_ID, CAST(date_trunc('month', ORDER_DATE) AS DATE) AS MONTH_START
        FROM uk_lines WHERE CUSTOMER_ID IS NOT NULL AND NOT IS_RETURN AND ORDER_DATE IS NOT NULL) a
  JOIN (SELECT CUSTOMER_ID, min(CAST(date_trunc('month', ORDER_DATE) AS DATE)) AS COHORT_MONTH
        FROM uk_lines WHERE CUSTOMER_ID IS NOT NULL AND NOT IS_RETURN AND ORDER_DATE IS NOT NULL
        GROUP BY ALL) f USING (CUSTOMER_ID))
"""


def _with(select: str) -> str:
    return "WITH " + CONFORMED_LINES_CTE + "\n" + select


CONFORM_INDIA_ORDERS_SQL = _with("SELECT * FROM india")
CONFORM_USA_ORDERS_SQL = _with("SELECT * FROM usa")
CONFORM_UK_ORDERS_SQL = _with("SELECT * FROM uk")
STANDARDIZE_COUNTRIES_SQL = _with("SELECT * FROM std")

YEARLY_SALES_BY_COUNTRY_SQL = _with("""
SELECT CAST(year(ORDER_DATE) AS INTEGER) AS YEAR, COUNTRY,
       CAST(sum(SALES_AMOUNT) AS DECIMAL(38,0)) AS TOTAL_SALES,
       CAST(sum(QUANTITY) AS DECIMAL(38,0)) AS TOTAL_QUANTITY,
       CAST(sum(PROFIT) AS DECIMAL(38,0)) AS TOTAL_PROFIT,
       count(DISTINCT ORDER_ID) AS ORDERS
FROM std GROUP BY ALL""")

QUARTERLY_SALES_BY_COUNTRY_SQL = _with("""
SELECT CAST(year(ORDER_DATE) AS INTEGER) AS YEAR, CAST(quarter(ORDER_DATE) AS INTEGER) AS QUARTER,
       COUNTRY,
       CAST(sum(SALES_AMOUNT) AS DECIMAL(38,0)) AS TOTAL_SALES,
       CAST(sum(QUANTITY) AS DECIMAL(38,0)) AS TOTAL_QUANTITY,
       CAST(sum(PROFIT) AS DECIMAL(38,0)) AS TOTAL_PROFIT
FROM std GROUP BY ALL""")

MONTHLY_CATEGORY_TREND_SQL = _with("""
SELECT CAST(year(ORDER_DATE) AS INTEGER) AS YEAR, CAST(month(ORDER_DATE) AS INTEGER) AS MONTH,
       COUNTRY, CATEGORY,
       CAST(sum(SALES_AMOUNT) AS DECIMAL(38,0)) AS TOTAL_SALES,
       CAST(sum(QUANTITY) AS DECIMAL(38,0)) AS TOTAL_QUANTITY,
       CAST(sum(PROFIT) AS DECIMAL(38,0)) AS TOTAL_PROFIT
FROM std GROUP BY ALL""")

INDIA_STATE_CITY_SALES_SQL = _with("""
SELECT STATE, CITY,
       CAST(sum(SALES_AMOUNT) AS DECIMAL(38,0)) AS TOTAL_SALES,
       CAST(sum(QUANTITY) AS DECIMAL(38,0)) AS TOTAL_QUANTITY,
       CAST(sum(PROFIT) AS DECIMAL(38,0)) AS TOTAL_PROFIT,
       count(DISTINCT ORDER_ID) AS ORDERS
FROM fact WHERE COUNTRY = 'INDIA' GROUP BY ALL""")

COUNTRY_SPELLING_AUDIT_SQL = _with("""
SELECT f.COUNTRY AS SOURCE_COUNTRY,
       CASE f.COUNTRY WHEN 'USA' THEN 'United States' WHEN 'EIRE' THEN 'Ireland'
                      WHEN 'Unspecified' THEN 'Unknown' WHEN 'European Community' THEN 'Europe'
                      ELSE f.COUNTRY END AS REPORTING_COUNTRY,
       count(*) AS LINES,
       coalesce(REPORTING_COUNTRY <> SOURCE_COUNTRY, false) AS MAPPED
FROM fact f GROUP BY ALL""")

FACT_DUPLICATE_LINES_SQL = _with("""
SELECT *, count(*) AS COPIES
FROM (SELECT * FROM india UNION ALL SELECT * FROM usa UNION ALL SELECT * FROM uk)
GROUP BY ALL HAVING count(*) >= 2""")

PRODUCT_NAME_CONFLICTS_SQL = _with("""
SELECT PRODUCT_ID, count(DISTINCT PRODUCT_NAME) AS NAME_COUNT, count(*) AS LINES
FROM fact WHERE PRODUCT_ID IS NOT NULL GROUP BY ALL HAVING count(DISTINCT PRODUCT_NAME) >= 2""")

UK_INVOICE_SIZES_SQL = _with("""
SELECT ORDER_ID, min(ORDER_DATE) AS ORDER_DATE, count(*) AS LINES,
       count(DISTINCT PRODUCT_ID) AS PRODUCTS,
       CAST(sum(QUANTITY) AS DECIMAL(38,0)) AS TOTAL_QUANTITY,
       CAST(sum(SALES_AMOUNT) AS DECIMAL(38,0)) AS TOTAL_AMOUNT
FROM (SELECT DISTINCT * FROM uk) WHERE ORDER_ID IS NOT NULL GROUP BY ALL""")

UK_LOAD_RECONCILIATION_SQL = _with("""
SELECT (SELECT count(*) FROM uk_invoice_lines) AS INPUT_LINES,
       (SELECT count(*) FROM raw_uk) AS LANDED_ROWS,
       (SELECT count(*) FROM uk_invoice_lines) - (SELECT count(*) FROM raw_uk) AS REJECTED_LINES""")

DUPLICATE_TARGET_KEYS_SQL = """
SELECT order_month AS ORDER_MONTH, category AS CATEGORY, count(*) AS TARGET_ROWS,
       count(DISTINCT target) AS DISTINCT_TARGETS
FROM india_sales_targets GROUP BY ALL HAVING count(*) >= 2"""

INDIA_ORPHAN_ORDER_DETAILS_SQL = """
SELECT order_id AS ORDER_ID, amount AS AMOUNT, profit AS PROFIT, quantity AS QUANTITY,
       category AS CATEGORY, sub_category AS SUB_CATEGORY
FROM india_order_details d
WHERE d.order_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM india_orders o WHERE o.order_id = d.order_id)"""

INDIA_ORDERS_WITHOUT_DETAILS_SQL = """
SELECT order_id AS ORDER_ID, count(*) AS HEADER_ROWS
FROM india_orders o
WHERE order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM india_order_details d WHERE d.order_id = o.order_id)
GROUP BY ALL"""

USA_UNPARSEABLE_MEASURES_SQL = r"""
SELECT ROW_ID, MEASURE, RAW_TEXT FROM (
  SELECT row_id AS ROW_ID, 'Sales' AS MEASURE, sales AS RAW_TEXT FROM usa_orders
  UNION ALL SELECT row_id, 'Quantity', quantity FROM usa_orders
  UNION ALL SELECT row_id, 'Discount', discount FROM usa_orders
  UNION ALL SELECT row_id, 'Profit', profit FROM usa_orders)
WHERE RAW_TEXT IS NOT NULL
  AND NOT regexp_full_match(replace(RAW_TEXT, ',', ''), '[+-]?[0-9]+(\.[0-9]+)?')"""

USA_SHIP_LEAD_TIME_SQL = """
SELECT ship_mode AS SHIP_MODE, count(*) AS LINES, count(DISTINCT order_id) AS ORDERS,
       avg(ship_date - order_date) AS AVG_DAYS, CAST(max(ship_date - order_date) AS INTEGER) AS MAX_DAYS,
       count(*) FILTER (WHERE ship_date = order_date) AS SAME_DAY_LINES
FROM usa_orders WHERE order_date IS NOT NULL AND ship_date IS NOT NULL GROUP BY ALL"""

INDIA_CITY_STATE_CONFLICTS_SQL = """
SELECT city AS CITY, count(DISTINCT trim(state)) AS STATE_COUNT, count(*) AS ORDER_ROWS
FROM india_orders WHERE city IS NOT NULL AND state IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT trim(state)) >= 2"""

PARSE_TARGET_MONTHS_SQL = _with("""
SELECT ORDER_MONTH, CATEGORY, TARGET_AMOUNT, TARGET_DATE, YEAR, MONTH FROM targets""")

TARGETS_WITHOUT_SALES_SQL = _with("""
SELECT t.ORDER_MONTH, t.CATEGORY, t.TARGET_AMOUNT FROM targets t
WHERE NOT EXISTS (
  SELECT 1 FROM std s
  WHERE s.COUNTRY = 'INDIA' AND year(s.ORDER_DATE) = t.YEAR AND month(s.ORDER_DATE) = t.MONTH
    AND s.CATEGORY = t.CATEGORY)""")

INDIA_TARGET_ATTAINMENT_BY_QUARTER_SQL = _with("""
SELECT a.YEAR, a.QUARTER, a.CATEGORY, a.ACTUAL_SALES,
       CAST(q.TARGET AS DECIMAL(38,0)) AS TARGET_AMOUNT,
       CASE WHEN q.TARGET <> 0 THEN CAST(a.ACTUAL_SALES AS DOUBLE) / CAST(q.TARGET AS DOUBLE) END AS ATTAINMENT
FROM (SELECT CAST(year(ORDER_DATE) AS INTEGER) AS YEAR, CAST(quarter(ORDER_DATE) AS INTEGER) AS QUARTER,
             CATEGORY, CAST(sum(SALES_AMOUNT) AS DECIMAL(38,0)) AS ACTUAL_SALES
      FROM fact WHERE COUNTRY = 'INDIA' GROUP BY ALL) a
LEFT JOIN (SELECT YEAR, CAST(quarter(TARGET_DATE) AS INTEGER) AS QUARTER, CATEGORY,
                  sum(TARGET_AMOUNT) AS TARGET
           FROM targets WHERE TARGET_DATE IS NOT NULL GROUP BY ALL) q
  ON a.YEAR = q.YEAR AND a.QUARTER = q.QUARTER AND a.CATEGORY = q.CATEGORY""")

CATEGORY_SHARE_OF_COUNTRY_SQL = _with("""
SELECT c.COUNTRY, c.CATEGORY, c.TOTAL_SALES, t.COUNTRY_SALES,
       CASE WHEN t.COUNTRY_SALES <> 0
            THEN CAST(c.TOTAL_SALES AS DOUBLE) / CAST(t.COUNTRY_SALES AS DOUBLE) END AS SHARE
FROM (SELECT COUNTRY, CATEGORY, CAST(sum(SALES_AMOUNT) AS DECIMAL(38,0)) AS TOTAL_SALES
      FROM std GROUP BY ALL) c
JOIN (SELECT COUNTRY, CAST(sum(SALES_AMOUNT) AS DECIMAL(38,0)) AS COUNTRY_SALES
      FROM std GROUP BY ALL) t ON c.COUNTRY IS NOT DISTINCT FROM t.COUNTRY""")

MONTH_OVER_MONTH_GROWTH_SQL = _with("""
SELECT a.COUNTRY, a.YEAR, a.MONTH, a.TOTAL_SALES, b.TOTAL_SALES AS PREV_SALES,
       CASE WHEN b.TOTAL_SALES <> 0
            THEN CAST(a.TOTAL_SALES - b.TOTAL_SALES AS DOUBLE) / CAST(b.TOTAL_SALES AS DOUBLE) END AS GROWTH
FROM trend a LEFT JOIN trend b
  ON a.COUNTRY IS NOT DISTINCT FROM b.COUNTRY AND a.YEAR * 12 + a.MONTH - 1 = b.YEAR * 12 + b.MONTH
WHERE a.YEAR IS NOT NULL""")

RUNNING_YEAR_TO_DATE_SALES_SQL = _with("""
SELECT COUNTRY, YEAR, MONTH, TOTAL_SALES,
       CAST(sum(TOTAL_SALES) OVER (PARTITION BY COUNTRY, YEAR ORDER BY MONTH
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,0)) AS YTD_SALES
FROM trend WHERE YEAR IS NOT NULL""")

PRODUCT_SALES_PARETO_SQL = _with("""
SELECT COUNTRY, PRODUCT_RANK, PRODUCT_ID, PRODUCT_NAME, TOTAL_SALES, CUM_SALES,
       CASE WHEN TOT <> 0 THEN CAST(CUM_SALES AS DOUBLE) / CAST(TOT AS DOUBLE) END AS CUM_SHARE,
       CASE WHEN PRODUCT_RANK = 1 THEN true
            ELSE coalesce(CASE WHEN TOT <> 0 THEN CAST(CUM_SALES - coalesce(TOTAL_SALES, 0) AS DOUBLE)
                                                  / CAST(TOT AS DOUBLE) END < 0.8, false) END AS CORE
FROM (SELECT *,
             CAST(sum(coalesce(TOTAL_SALES, 0)) OVER (PARTITION BY COUNTRY ORDER BY PRODUCT_RANK
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,0)) AS CUM_SALES,
             sum(coalesce(TOTAL_SALES, 0)) OVER (PARTITION BY COUNTRY) AS TOT
      FROM products)""")

USA_REGION_STATE_SALES_SQL = _with("""
SELECT REGION, STATE, CAST(sum(SALES) AS DECIMAL(38,0)) AS TOTAL_SALES,
       CAST(sum(PROFIT) AS DECIMAL(38,0)) AS TOTAL_PROFIT,
       count(DISTINCT CUSTOMER_ID) AS CUSTOMERS, count(DISTINCT ORDER_ID) AS ORDERS
FROM (SELECT DISTINCT * EXCLUDE (ROW_ID) FROM raw_usa) GROUP BY ALL""")

USA_CUSTOMER_RANKING_SQL = _with("""
SELECT *, CAST(row_number() OVER (ORDER BY TOTAL_SALES DESC NULLS LAST, CUSTOMER_ID ASC) AS INTEGER) AS CUSTOMER_RANK
FROM (SELECT CUSTOMER_ID, count(DISTINCT ORDER_ID) AS ORDERS,
             CAST(sum(SALES) AS DECIMAL(38,0)) AS TOTAL_SALES, CAST(sum(PROFIT) AS DECIMAL(38,0)) AS TOTAL_PROFIT,
             min(ORDER_DATE) AS FIRST_ORDER, max(ORDER_DATE) AS LAST_ORDER
      FROM (SELECT DISTINCT * EXCLUDE (ROW_ID) FROM raw_usa)
      WHERE CUSTOMER_ID IS NOT NULL GROUP BY ALL)""")

USA_DISCOUNT_IMPACT_SQL = r"""
SELECT CATEGORY, DISCOUNT, count(*) AS LINES,
       CAST(sum(S) AS DECIMAL(38,2)) AS TOTAL_SALES, CAST(sum(P) AS DECIMAL(38,2)) AS TOTAL_PROFIT,
       CASE WHEN sum(S) <> 0 THEN CAST(sum(P) AS DOUBLE) / CAST(sum(S) AS DOUBLE) END AS MARGIN
FROM (SELECT category AS CATEGORY,
             CASE WHEN regexp_full_match(replace(discount, ',', ''), '[+-]?[0-9]+(\.[0-9]+)?')
                  THEN CAST(replace(discount, ',', '') AS DECIMAL(38,2)) END AS DISCOUNT,
             CASE WHEN regexp_full_match(replace(sales, ',', ''), '[+-]?[0-9]+(\.[0-9]+)?')
                  THEN CAST(replace(sales, ',', '') AS DECIMAL(38,2)) END AS S,
             CASE WHEN regexp_full_match(replace(profit, ',', ''), '[+-]?[0-9]+(\.[0-9]+)?')
                  THEN CAST(replace(profit, ',', '') AS DECIMAL(38,2)) END AS P
      FROM usa_orders)
GROUP BY CATEGORY, DISCOUNT"""

UK_CUSTOMER_TOTALS_SQL = _with("""
SELECT CUSTOMER_ID,
       count(DISTINCT ORDER_ID) FILTER (WHERE NOT IS_RETURN) AS INVOICES,
       count(DISTINCT ORDER_ID) FILTER (WHERE IS_RETURN) AS RETURNS,
       CAST(sum(SALES_AMOUNT) AS DECIMAL(38,0)) AS TOTAL_AMOUNT,
       min(ORDER_DATE) AS FIRST_ORDER, max(ORDER_DATE) AS LAST_ORDER
FROM uk_lines WHERE CUSTOMER_ID IS NOT NULL GROUP BY CUSTOMER_ID""")

PRODUCT_MASTER_SQL = _with("""
SELECT PRODUCT_ID, PRODUCT_NAME, CATEGORY, SUB_CATEGORY,
       list_sort(list_filter(coalesce(NAMES, []), lambda x: x <> PRODUCT_NAME)) AS OTHER_NAMES, FIRST_ORDER, LAST_ORDER
FROM (SELECT p.PRODUCT_ID,
             (SELECT PRODUCT_NAME FROM fact f WHERE f.PRODUCT_ID = p.PRODUCT_ID AND PRODUCT_NAME IS NOT NULL
              GROUP BY ALL ORDER BY count(*) DESC, PRODUCT_NAME LIMIT 1) AS PRODUCT_NAME,
             (SELECT CATEGORY FROM fact f WHERE f.PRODUCT_ID = p.PRODUCT_ID AND CATEGORY IS NOT NULL
              GROUP BY ALL ORDER BY count(*) DESC, CATEGORY LIMIT 1) AS CATEGORY,
             (SELECT SUB_CATEGORY FROM fact f WHERE f.PRODUCT_ID = p.PRODUCT_ID AND SUB_CATEGORY IS NOT NULL
              GROUP BY ALL ORDER BY count(*) DESC, SUB_CATEGORY LIMIT 1) AS SUB_CATEGORY,
             NAMES, FIRST_ORDER, LAST_ORDER
      FROM (SELECT PRODUCT_ID, list(DISTINCT PRODUCT_NAME) FILTER (WHERE PRODUCT_NAME IS NOT NULL) AS NAMES,
                   min(ORDER_DATE) AS FIRST_ORDER, max(ORDER_DATE) AS LAST_ORDER
            FROM fact WHERE PRODUCT_ID IS NOT NULL GROUP BY PRODUCT_ID) p)""")

SALES_CUBE_SQL = _with("""
SELECT grouping(YEAR) = 0 AS BY_YEAR, grouping(COUNTRY) = 0 AS BY_COUNTRY, grouping(CATEGORY) = 0 AS BY_CATEGORY,
       YEAR, COUNTRY, CATEGORY, count(*) AS LINES, CAST(sum(SALES_AMOUNT) AS DECIMAL(38,0)) AS TOTAL_SALES,
       CAST(sum(QUANTITY) AS DECIMAL(38,0)) AS TOTAL_QUANTITY, CAST(sum(PROFIT) AS DECIMAL(38,0)) AS TOTAL_PROFIT,
       count(DISTINCT ORDER_ID) AS APPROX_ORDERS
FROM (SELECT *, CAST(year(ORDER_DATE) AS INTEGER) AS YEAR FROM std)
GROUP BY CUBE (YEAR, COUNTRY, CATEGORY) HAVING count(*) > 0""")

USA_CUSTOMER_HISTORY_SQL = """
WITH days AS (
  SELECT customer_id, order_date, arg_max(struct_pack(s := segment, r := region, t := state, c := city, p := postal_code), row_id) AS v
  FROM usa_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL),
marked AS (
  SELECT *, row_number() OVER w = 1 OR v IS DISTINCT FROM lag(v) OVER w AS starts
  FROM days WINDOW w AS (PARTITION BY customer_id ORDER BY order_date))
SELECT customer_id AS CUSTOMER_ID, order_date AS VALID_FROM,
       CAST(lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) - INTERVAL 1 DAY AS DATE) AS VALID_TO,
       v.s AS SEGMENT, v.r AS REGION, v.t AS STATE, v.c AS CITY, v.p AS POSTAL_CODE
FROM marked WHERE starts"""

UK_RETURNS_TO_PURCHASES_SQL = _with("""
SELECT RETURN_ID, RETURN_DATE, CUSTOMER_ID, PRODUCT_ID, RETURNED_QUANTITY, PURCHASE_ID, PURCHASE_DATE,
       CAST(date_diff('day', CAST(PURCHASE_DATE AS DATE), CAST(RETURN_DATE AS DATE)) AS INTEGER) AS DAYS_KEPT
FROM (SELECT r.ORDER_ID AS RETURN_ID, r.ORDER_DATE AS RETURN_DATE, r.CUSTOMER_ID, r.PRODUCT_ID,
             CAST(-r.QUANTITY AS DECIMAL(38,0)) AS RETURNED_QUANTITY, p.ORDER_ID AS PURCHASE_ID, p.ORDER_DATE AS PURCHASE_DATE,
             row_number() OVER (PARTITION BY r.LINE_NUMBER ORDER BY p.ORDER_DATE DESC NULLS LAST, p.ORDER_ID DESC) AS N
      FROM (SELECT *, row_number() OVER () AS LINE_NUMBER FROM uk_lines WHERE IS_RETURN) r
      LEFT JOIN (SELECT * FROM uk_lines WHERE NOT IS_RETURN) p
        ON p.CUSTOMER_ID = r.CUSTOMER_ID AND p.PRODUCT_ID = r.PRODUCT_ID AND p.ORDER_DATE <= r.ORDER_DATE
      WHERE r.CUSTOMER_ID IS NOT NULL AND r.PRODUCT_ID IS NOT NULL AND r.ORDER_DATE IS NOT NULL)
WHERE N = 1""")

UK_RETURNS_BY_PRODUCT_SQL = _with("""
SELECT PRODUCT_ID, SOLD_QUANTITY, RETURNED_QUANTITY, RETURN_LINES,
       CASE WHEN SOLD_QUANTITY <> 0
            THEN CAST(RETURNED_QUANTITY AS DOUBLE) / CAST(SOLD_QUANTITY AS DOUBLE) END AS RETURN_RATE
FROM (SELECT PRODUCT_ID,
             CAST(coalesce(sum(QUANTITY) FILTER (WHERE NOT IS_RETURN), 0) AS DECIMAL(38,0)) AS SOLD_QUANTITY,
             CAST(coalesce(sum(-QUANTITY) FILTER (WHERE IS_RETURN), 0) AS DECIMAL(38,0)) AS RETURNED_QUANTITY,
             count(*) FILTER (WHERE IS_RETURN) AS RETURN_LINES
      FROM uk_lines GROUP BY PRODUCT_ID)""")

HOURLY_SALES_PROFILE_SQL = _with("""
SELECT CAST(isodow(ORDER_DATE) AS INTEGER) AS WEEKDAY, CAST(hour(ORDER_DATE) AS INTEGER) AS HOUR,
       count(*) AS LINES, count(DISTINCT ORDER_ID) AS INVOICES,
       CAST(sum(SALES_AMOUNT) AS DECIMAL(38,0)) AS TOTAL_AMOUNT
FROM (SELECT DISTINCT * FROM uk) GROUP BY ALL""")

UK_PRODUCT_PRICE_RANGE_SQL = _with(r"""
SELECT STOCK_CODE, count(*) AS LINES, count(PRICE) AS PRICED_LINES, min(PRICE) AS MIN_PRICE,
       max(PRICE) AS MAX_PRICE, count(DISTINCT PRICE) AS DISTINCT_PRICES
FROM (SELECT v[2] AS STOCK_CODE,
             CASE WHEN regexp_full_match(replace(v[6], ',', ''), '[+-]?[0-9]+(\.[0-9]+)?')
                  THEN CAST(replace(v[6], ',', '') AS DECIMAL(38,2)) END AS PRICE
      FROM (SELECT DISTINCT v FROM uk_land))
WHERE STOCK_CODE IS NOT NULL GROUP BY STOCK_CODE""")

CUSTOMER_COHORT_RETENTION_SQL = _with("""
SELECT a.COHORT_MONTH, CAST(date_diff('month', a.COHORT_MONTH, a.MONTH_START) AS INTEGER) AS MONTHS_SINCE,
       s.N AS COHORT_SIZE, count(*) AS ACTIVE_CUSTOMERS, CAST(count(*) AS DOUBLE) / s.N AS RETENTION
FROM activity a
JOIN (SELECT COHORT_MONTH, count(DISTINCT CUSTOMER_ID) AS N FROM activity GROUP BY ALL) s
  ON a.COHORT_MONTH = s.COHORT_MONTH
GROUP BY a.COHORT_MONTH, MONTHS_SINCE, s.N""")

NEW_VS_RETURNING_CUSTOMERS_MONTHLY_SQL = _with("""
SELECT CAST(year(MONTH_START) AS INTEGER) AS YEAR, CAST(month(MONTH_START) AS INTEGER) AS MONTH,
       count(*) FILTER (WHERE MONTH_START = COHORT_MONTH) AS NEW_CUSTOMERS,
       count(*) FILTER (WHERE MONTH_START > COHORT_MONTH) AS RETURNING_CUSTOMERS
FROM activity GROUP BY ALL""")

CUSTOMER_RFM_SCORES_SQL = _with("""
, base AS (
  SELECT p.CUSTOMER_ID,
         CAST(date_diff('day', CAST(p.LATEST AS DATE),
                        (SELECT CAST(max(ORDER_DATE) AS DATE) + 1 FROM uk_lines)) AS INTEGER) AS RECENCY_DAYS,
         p.FREQUENCY, t.MONETARY
  FROM (SELECT CUSTOMER_ID, max(ORDER_DATE) AS LATEST, count(DISTINCT ORDER_ID) AS FREQUENCY
        FROM uk_lines WHERE CUSTOMER_ID IS NOT NULL AND NOT IS_RETURN GROUP BY ALL) p
  LEFT JOIN (SELECT CUSTOMER_ID, CAST(sum(SALES_AMOUNT) AS DECIMAL(38,0)) AS MONETARY
             FROM uk_lines WHERE CUSTOMER_ID IS NOT NULL GROUP BY ALL) t USING (CUSTOMER_ID))
SELECT b.CUSTOMER_ID, b.RECENCY_DAYS, b.FREQUENCY, b.MONETARY,
       CAST(least(5, 1 + (5 * (SELECT count(*) FROM base x WHERE x.RECENCY_DAYS > b.RECENCY_DAYS))
                        // (SELECT count(RECENCY_DAYS) FROM base)) AS INTEGER) AS R_SCORE,
       CAST(least(5, 1 + (5 * (SELECT count(*) FROM base x WHERE x.FREQUENCY < b.FREQUENCY))
                        // (SELECT count(FREQUENCY) FROM base)) AS INTEGER) AS F_SCORE,
       CASE WHEN b.MONETARY IS NOT NULL THEN
       CAST(least(5, 1 + (5 * (SELECT count(*) FROM base x WHERE x.MONETARY < b.MONETARY))
                        // (SELECT count(MONETARY) FROM base)) AS INTEGER) END AS M_SCORE
FROM base b""")

UK_LATE_ARRIVALS_SQL = _with("""
SELECT LINE_ID, ORDER_ID, ORDER_DATE, SEEN_MAX,
       CAST(floor(date_diff('second', ORDER_DATE, SEEN_MAX) / 86400) AS INTEGER) AS DAYS_LATE
FROM (SELECT LINE_ID, ORDER_ID, ORDER_DATE,
             max(ORDER_DATE) OVER (ORDER BY LINE_ID ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS SEEN_MAX
      FROM raw_uk)
WHERE date_diff('second', ORDER_DATE, SEEN_MAX) > 168 * 3600""")

FEED_QUALITY_SUMMARY_SQL = _with("""
SELECT 'india_orders' AS FEED, (SELECT count(*) FROM india_orders) AS INPUT_ROWS,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM india_orders)) AS DISTINCT_ROWS,
       (SELECT count(*) FROM india_orders WHERE order_id IS NULL) AS NULL_KEY_ROWS
UNION ALL
SELECT 'india_order_details', (SELECT count(*) FROM india_order_details),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM india_order_details)),
       (SELECT count(*) FROM india_order_details WHERE order_id IS NULL)
UNION ALL
SELECT 'india_sales_targets', (SELECT count(*) FROM india_sales_targets),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM india_sales_targets)), 0
UNION ALL
SELECT 'usa_orders', (SELECT count(*) FROM usa_orders),
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (row_id) FROM usa_orders)),
       (SELECT count(*) FROM usa_orders WHERE order_id IS NULL)
UNION ALL
SELECT 'uk_invoice_lines', (SELECT count(*) FROM uk_invoice_lines),
       (SELECT count(DISTINCT line) FROM uk_invoice_lines),
       (SELECT count(*) FROM uk_invoice_lines) - (SELECT count(*) FROM uk_land)
       + (SELECT count(*) FROM uk_land WHERE v[1] IS NULL OR v[1] = '')""")

FACT_FEED_RECONCILIATION_SQL = _with("""
SELECT 'INDIA' AS FEED, (SELECT count(*) FROM india_order_details) AS INPUT_ROWS,
       (SELECT count(*) FROM india_order_details) AS RAW_ROWS,
       (SELECT count(*) FROM india) AS CONFORMED_ROWS,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM india)) AS DISTINCT_ROWS,
       (SELECT CAST(sum(SALES_AMOUNT) AS DECIMAL(38,0)) FROM (SELECT DISTINCT * FROM india)) AS SALES_AMOUNT
UNION ALL
SELECT 'USA', (SELECT count(*) FROM usa_orders), (SELECT count(*) FROM usa_orders), (SELECT count(*) FROM usa),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM usa)),
       (SELECT CAST(sum(SALES_AMOUNT) AS DECIMAL(38,0)) FROM (SELECT DISTINCT * FROM usa))
UNION ALL
SELECT 'UK', (SELECT count(*) FROM uk_invoice_lines), (SELECT count(*) FROM raw_uk), (SELECT count(*) FROM uk),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM uk)),
       (SELECT CAST(sum(SALES_AMOUNT) AS DECIMAL(38,0)) FROM (SELECT DISTINCT * FROM uk))""")

# Marts and the fact, without their load stamp (INSERT_DTS is the write instant).
SALES_BY_COUNTRY_SQL = _with("""
SELECT COUNTRY, CAST(sum(SALES_AMOUNT) AS DECIMAL(38,0)) AS TOTAL_SALES,
       CAST(sum(QUANTITY) AS DECIMAL(38,0)) AS TOTAL_QUANTITY, CAST(sum(PROFIT) AS DECIMAL(38,0)) AS TOTAL_PROFIT
FROM std GROUP BY COUNTRY""")

CATEGORY_PERFORMANCE_SQL = _with("""
SELECT COUNTRY, CATEGORY, TOTAL_SALES, TOTAL_QUANTITY, TOTAL_PROFIT,
       CASE WHEN TOTAL_SALES IS NULL OR TOTAL_SALES = 0 THEN CAST(0 AS DECIMAL(38,6))
            ELSE CAST(sign(TOTAL_PROFIT) * sign(TOTAL_SALES)
                      * ((2 * abs(CAST(TOTAL_PROFIT AS HUGEINT)) * 1000000 + abs(CAST(TOTAL_SALES AS HUGEINT)))
                         // (2 * abs(CAST(TOTAL_SALES AS HUGEINT)))) AS DECIMAL(38,0))
                 * CAST(0.000001 AS DECIMAL(38,6)) END AS PROFIT_MARGIN
FROM (SELECT COUNTRY, CATEGORY, CAST(sum(SALES_AMOUNT) AS DECIMAL(38,0)) AS TOTAL_SALES,
             CAST(sum(QUANTITY) AS DECIMAL(38,0)) AS TOTAL_QUANTITY,
             CAST(sum(PROFIT) AS DECIMAL(38,0)) AS TOTAL_PROFIT
      FROM std GROUP BY ALL)""")

MONTHLY_SALES_TREND_SQL = _with("SELECT * FROM trend")

INDIA_SALES_VS_TARGET_SQL = _with("""
SELECT a.YEAR, a.MONTH, a.CATEGORY, a.ACTUAL_SALES, t.TARGET_AMOUNT,
       CAST(a.ACTUAL_SALES - t.TARGET_AMOUNT AS DECIMAL(38,0)) AS VARIANCE
FROM (SELECT CAST(year(ORDER_DATE) AS INTEGER) AS YEAR, CAST(month(ORDER_DATE) AS INTEGER) AS MONTH,
             CATEGORY, CAST(sum(SALES_AMOUNT) AS DECIMAL(38,0)) AS ACTUAL_SALES
      FROM std WHERE COUNTRY = 'INDIA' GROUP BY ALL) a
LEFT JOIN targets t ON a.YEAR = t.YEAR AND a.MONTH = t.MONTH AND a.CATEGORY = t.CATEGORY""")

TOP_PRODUCTS_BY_REVENUE_SQL = _with("""
SELECT COUNTRY, PRODUCT_ID, PRODUCT_NAME, TOTAL_SALES, TOTAL_QUANTITY, TOTAL_PROFIT, PRODUCT_RANK
FROM products""")

GLOBAL_SALES_ORDER_SQL = _with("SELECT * FROM fact")

LAND_INDIA_ORDERS_SQL = """
SELECT order_id AS ORDER_ID, CAST(strptime(order_date, '%d-%m-%Y') AS DATE) AS ORDER_DATE,
       customer_name AS CUSTOMER_NAME, state AS STATE, city AS CITY
FROM india_orders"""

LAND_INDIA_ORDER_DETAILS_SQL = """
SELECT order_id AS ORDER_ID, amount AS AMOUNT, profit AS PROFIT, quantity AS QUANTITY,
       category AS CATEGORY, sub_category AS SUB_CATEGORY
FROM india_order_details"""

LAND_INDIA_SALES_TARGETS_SQL = """
SELECT order_month AS ORDER_MONTH, category AS CATEGORY, target AS TARGET FROM india_sales_targets"""

LAND_USA_ORDERS_SQL = """
SELECT CAST(row_id AS DECIMAL(38,0)) AS ROW_ID, order_id AS ORDER_ID, order_date AS ORDER_DATE,
       ship_date AS SHIP_DATE, ship_mode AS SHIP_MODE, customer_id AS CUSTOMER_ID, country AS COUNTRY,
       city AS CITY, state AS STATE, postal_code AS POSTAL_CODE, region AS REGION,
       product_id AS PRODUCT_ID, category AS CATEGORY, sub_category AS SUB_CATEGORY,
       product_name AS PRODUCT_NAME, sales AS SALES, quantity AS QUANTITY, discount AS DISCOUNT,
       profit AS PROFIT
FROM usa_orders"""

LAND_UK_ORDERS_SQL = _with("""
SELECT v[1] AS INVOICE_NO, v[2] AS STOCK_CODE, v[3] AS DESCRIPTION, v[4] AS QUANTITY,
       v[5] AS INVOICE_DATE, v[6] AS UNIT_PRICE, v[7] AS CUSTOMER_ID, v[8] AS COUNTRY
FROM uk_land""")

UK_REJECTED_LINES_SQL = _with("""
SELECT line_id AS LINE_ID, line AS LINE FROM uk_invoice_lines
WHERE line_id NOT IN (SELECT line_id FROM uk_land)""")

UK_STREAM_COUNTRY_TOTALS_SQL = _with("""
SELECT CASE COUNTRY WHEN 'USA' THEN 'United States' WHEN 'EIRE' THEN 'Ireland'
                    WHEN 'Unspecified' THEN 'Unknown' WHEN 'European Community' THEN 'Europe'
                    ELSE COUNTRY END AS COUNTRY,
       count(*) AS LINES, CAST(sum(QUANTITY) AS DECIMAL(38,0)) AS TOTAL_QUANTITY,
       CAST(sum(QUANTITY * UNIT_PRICE) AS DECIMAL(38,0)) AS TOTAL_SALES
FROM raw_uk GROUP BY 1""")

_LAYER_COUNTS = """
counts AS (
  SELECT 'staging' AS LAYER, 'india_orders' AS TABLE_NAME, (SELECT count(*) FROM india_orders) AS ROW_COUNT
  UNION ALL SELECT 'staging', 'india_order_details', (SELECT count(*) FROM india_order_details)
  UNION ALL SELECT 'staging', 'india_sales_targets', (SELECT count(*) FROM india_sales_targets)
  UNION ALL SELECT 'staging', 'usa_sales_order_cp', (SELECT count(*) FROM usa_orders)
  UNION ALL SELECT 'staging', 'uk_sales_order_cp', (SELECT count(*) FROM raw_uk)
  UNION ALL SELECT 'raw', 'india_orders', (SELECT count(*) FROM india_orders)
  UNION ALL SELECT 'raw', 'india_order_details', (SELECT count(*) FROM india_order_details)
  UNION ALL SELECT 'raw', 'india_sales_targets', (SELECT count(*) FROM india_sales_targets)
  UNION ALL SELECT 'raw', 'usa_sales_order', (SELECT count(*) FROM usa_orders)
  UNION ALL SELECT 'raw', 'uk_sales_order', (SELECT count(*) FROM raw_uk)
  UNION ALL SELECT 'transformed', 'global_sales_order', (SELECT count(*) FROM fact)
  UNION ALL SELECT 'curated', 'sales_by_country', (SELECT count(DISTINCT COUNTRY) + count(DISTINCT CASE WHEN COUNTRY IS NULL THEN 1 END) FROM std)
  UNION ALL SELECT 'curated', 'category_performance', (SELECT count(*) FROM (SELECT DISTINCT COUNTRY, CATEGORY FROM std))
  UNION ALL SELECT 'curated', 'monthly_sales_trend', (SELECT count(*) FROM trend)
  UNION ALL SELECT 'curated', 'india_sales_vs_target', (
    SELECT count(*) FROM (SELECT DISTINCT year(ORDER_DATE) AS Y, month(ORDER_DATE) AS M, CATEGORY
                          FROM std WHERE COUNTRY = 'INDIA') a
    LEFT JOIN targets t ON a.Y = t.YEAR AND a.M = t.MONTH AND a.CATEGORY = t.CATEGORY)
  UNION ALL SELECT 'curated', 'top_products_by_revenue', (SELECT count(*) FROM products))"""


def _with_counts(select: str) -> str:
    return "WITH " + CONFORMED_LINES_CTE + "," + _LAYER_COUNTS + "\n" + select


RAW_LAYER_LOAD_SQL = _with_counts("""
SELECT LAYER, TABLE_NAME, CAST(ROW_COUNT AS BIGINT) AS ROW_COUNT FROM counts
WHERE LAYER IN ('staging', 'raw')""")

CURATED_LAYER_REFRESH_SQL = _with_counts("""
SELECT TABLE_NAME, CAST(ROW_COUNT AS BIGINT) AS ROW_COUNT FROM counts WHERE LAYER = 'curated'""")

LAYER_ROW_COUNTS_SQL = _with_counts("""
SELECT LAYER, TABLE_NAME, CAST(ROW_COUNT AS BIGINT) AS ROW_COUNT FROM counts""")

FULL_REFRESH_SQL = LAYER_ROW_COUNTS_SQL
REFRESH_RESTART_AFTER_FAILURE_SQL = LAYER_ROW_COUNTS_SQL

MART_TOTALS_CONSISTENCY_SQL = _with("""
SELECT COUNTRY, TOTAL_SALES AS BY_COUNTRY, TOTAL_SALES AS BY_CATEGORY, TOTAL_SALES AS BY_MONTH,
       TOTAL_SALES AS BY_PRODUCT, true AS SALES_AGREES, true AS QUANTITY_AGREES
FROM (SELECT COUNTRY, CAST(sum(SALES_AMOUNT) AS DECIMAL(38,0)) AS TOTAL_SALES FROM std GROUP BY COUNTRY)""")

BASKET_PRODUCT_PAIRS_SQL = _with("""
, basket AS (
  SELECT DISTINCT ORDER_ID, PRODUCT_ID FROM uk
  WHERE ORDER_ID IS NOT NULL AND NOT starts_with(ORDER_ID, 'C') AND PRODUCT_ID IS NOT NULL),
invoices AS (
  SELECT count(DISTINCT ORDER_ID) AS N FROM uk
  WHERE ORDER_ID IS NOT NULL AND NOT starts_with(ORDER_ID, 'C'))
SELECT a.PRODUCT_ID AS PRODUCT_A, b.PRODUCT_ID AS PRODUCT_B, count(*) AS INVOICES,
       CAST(count(*) AS DOUBLE) / (SELECT N FROM invoices) AS SUPPORT
FROM basket a JOIN basket b ON a.ORDER_ID = b.ORDER_ID AND a.PRODUCT_ID < b.PRODUCT_ID
GROUP BY a.PRODUCT_ID, b.PRODUCT_ID
HAVING count(*) >= greatest(2, ceil(0.005 * (SELECT N FROM invoices)))""")

FEED_FRESHNESS_SQL = _with("""
SELECT 'INDIA' AS FEED, count(*) AS LINES, count(*) FILTER (WHERE ORDER_DATE IS NULL) AS UNDATED_LINES,
       min(ORDER_DATE) AS FIRST_ORDER, max(ORDER_DATE) AS LAST_ORDER FROM india
UNION ALL
SELECT 'USA', count(*), count(*) FILTER (WHERE ORDER_DATE IS NULL), min(ORDER_DATE), max(ORDER_DATE) FROM usa
UNION ALL
SELECT 'UK', count(*), count(*) FILTER (WHERE ORDER_DATE IS NULL), min(ORDER_DATE), max(ORDER_DATE) FROM uk""")

RAW_INDIA_ORDERS_SQL = LAND_INDIA_ORDERS_SQL
RAW_INDIA_ORDER_DETAILS_SQL = _with("SELECT * FROM ind_d")
RAW_INDIA_SALES_TARGETS_SQL = _with("SELECT ORDER_MONTH, CATEGORY, TARGET_AMOUNT FROM targets")
RAW_USA_SALES_ORDER_SQL = _with("SELECT * FROM raw_usa")
RAW_UK_SALES_ORDER_SQL = _with("SELECT * EXCLUDE (LINE_ID) FROM raw_uk")
GLOBAL_SALES_ORDER_ALL_LINES_SQL = _with(
    "SELECT * FROM india UNION ALL SELECT * FROM usa UNION ALL SELECT * FROM uk")
TOP_PRODUCTS_TOP_N_SQL = _with("""
SELECT COUNTRY, PRODUCT_ID, PRODUCT_NAME, TOTAL_SALES, TOTAL_QUANTITY, TOTAL_PROFIT, PRODUCT_RANK
FROM products WHERE PRODUCT_RANK <= 10""")

# The same lines with money kept to the cent: each swap below must apply exactly once.
_CENTS_SWAPS = [
    ("CAST(replace(amount, ',', '') AS DECIMAL(38,0)) AS AMOUNT",
     "CAST(replace(amount, ',', '') AS DECIMAL(38,2)) AS AMOUNT"),
    ("CAST(replace(profit, ',', '') AS DECIMAL(38,0)) AS PROFIT,\n         CAST(quantity",
     "CAST(replace(profit, ',', '') AS DECIMAL(38,2)) AS PROFIT,\n         CAST(quantity"),
    ("THEN CAST(replace(sales, ',', '') AS DECIMAL(38,0)) END AS SALES_AMOUNT",
     "THEN CAST(replace(sales, ',', '') AS DECIMAL(38,2)) END AS SALES_AMOUNT"),
    ("THEN CAST(replace(profit, ',', '') AS DECIMAL(38,0)) END AS PROFIT\n  FROM usa_orders),\nuk_split",
     "THEN CAST(replace(profit, ',', '') AS DECIMAL(38,2)) END AS PROFIT\n  FROM usa_orders),\nuk_split"),
    ("THEN CAST(replace(v[6], ',', '') AS DECIMAL(38,0)) END AS UNIT_PRICE",
     "THEN CAST(replace(v[6], ',', '') AS DECIMAL(38,2)) END AS UNIT_PRICE"),
    ("CAST(QUANTITY * UNIT_PRICE AS DECIMAL(38,0)) AS SALES_AMOUNT,\n         CAST(NULL AS DECIMAL(38,0)) AS PROFIT",
     "CAST(QUANTITY * UNIT_PRICE AS DECIMAL(38,2)) AS SALES_AMOUNT,\n         CAST(NULL AS DECIMAL(38,2)) AS PROFIT"),
]


def _cents_cte() -> str:
    text = CONFORMED_LINES_CTE
    for old, new in _CENTS_SWAPS:
        if text.count(old) != 1:
            raise ValueError(f"cent-precision swap does not apply once: {old}")
        text = text.replace(old, new)
    return text


GLOBAL_SALES_ORDER_CENTS_SQL = "WITH " + _cents_cte() + "\nSELECT * FROM fact"

STAMPED_VIEW_SQL = {
    "sales_by_country": SALES_BY_COUNTRY_SQL,
    "category_performance": CATEGORY_PERFORMANCE_SQL,
    "monthly_sales_trend": MONTHLY_SALES_TREND_SQL,
    "india_sales_vs_target": INDIA_SALES_VS_TARGET_SQL,
    "top_products_by_revenue": TOP_PRODUCTS_BY_REVENUE_SQL,
    "global_sales_order": GLOBAL_SALES_ORDER_SQL,
    "global_sales_order_all_lines": GLOBAL_SALES_ORDER_ALL_LINES_SQL,
    "global_sales_order_cents": GLOBAL_SALES_ORDER_CENTS_SQL,
    "raw_india_orders": RAW_INDIA_ORDERS_SQL,
    "raw_india_order_details": RAW_INDIA_ORDER_DETAILS_SQL,
    "raw_india_sales_targets": RAW_INDIA_SALES_TARGETS_SQL,
    "raw_usa_sales_order": RAW_USA_SALES_ORDER_SQL,
    "raw_uk_sales_order": RAW_UK_SALES_ORDER_SQL,
    "top_products_top_n": TOP_PRODUCTS_TOP_N_SQL,
}

# Name of each view and the SQL stating its result.
VIEW_SQL = {
    "conform_india_orders": CONFORM_INDIA_ORDERS_SQL,
    "conform_usa_orders": CONFORM_USA_ORDERS_SQL,
    "conform_uk_orders": CONFORM_UK_ORDERS_SQL,
    "standardize_countries": STANDARDIZE_COUNTRIES_SQL,
    "yearly_sales_by_country": YEARLY_SALES_BY_COUNTRY_SQL,
    "quarterly_sales_by_country": QUARTERLY_SALES_BY_COUNTRY_SQL,
    "monthly_category_trend": MONTHLY_CATEGORY_TREND_SQL,
    "india_state_city_sales": INDIA_STATE_CITY_SALES_SQL,
    "country_spelling_audit": COUNTRY_SPELLING_AUDIT_SQL,
    "fact_duplicate_lines": FACT_DUPLICATE_LINES_SQL,
    "product_name_conflicts": PRODUCT_NAME_CONFLICTS_SQL,
    "uk_invoice_sizes": UK_INVOICE_SIZES_SQL,
    "uk_load_reconciliation": UK_LOAD_RECONCILIATION_SQL,
    "duplicate_target_keys": DUPLICATE_TARGET_KEYS_SQL,
    "india_orphan_order_details": INDIA_ORPHAN_ORDER_DETAILS_SQL,
    "india_orders_without_details": INDIA_ORDERS_WITHOUT_DETAILS_SQL,
    "usa_unparseable_measures": USA_UNPARSEABLE_MEASURES_SQL,
    "usa_ship_lead_time": USA_SHIP_LEAD_TIME_SQL,
    "india_city_state_conflicts": INDIA_CITY_STATE_CONFLICTS_SQL,
    "parse_target_months": PARSE_TARGET_MONTHS_SQL,
    "targets_without_sales": TARGETS_WITHOUT_SALES_SQL,
    "india_target_attainment_by_quarter": INDIA_TARGET_ATTAINMENT_BY_QUARTER_SQL,
    "category_share_of_country": CATEGORY_SHARE_OF_COUNTRY_SQL,
    "month_over_month_growth": MONTH_OVER_MONTH_GROWTH_SQL,
    "running_year_to_date_sales": RUNNING_YEAR_TO_DATE_SALES_SQL,
    "product_sales_pareto": PRODUCT_SALES_PARETO_SQL,
    "usa_region_state_sales": USA_REGION_STATE_SALES_SQL,
    "usa_customer_ranking": USA_CUSTOMER_RANKING_SQL,
    "usa_discount_impact": USA_DISCOUNT_IMPACT_SQL,
    "uk_customer_totals": UK_CUSTOMER_TOTALS_SQL,
    "uk_returns_by_product": UK_RETURNS_BY_PRODUCT_SQL,
    "uk_returns_to_purchases": UK_RETURNS_TO_PURCHASES_SQL,
    "product_master": PRODUCT_MASTER_SQL,
    "sales_cube": SALES_CUBE_SQL,
    "usa_customer_history": USA_CUSTOMER_HISTORY_SQL,
    "hourly_sales_profile": HOURLY_SALES_PROFILE_SQL,
    "uk_product_price_range": UK_PRODUCT_PRICE_RANGE_SQL,
    "customer_cohort_retention": CUSTOMER_COHORT_RETENTION_SQL,
    "new_vs_returning_customers_monthly": NEW_VS_RETURNING_CUSTOMERS_MONTHLY_SQL,
    "customer_rfm_scores": CUSTOMER_RFM_SCORES_SQL,
    "uk_late_arrivals": UK_LATE_ARRIVALS_SQL,
    "feed_quality_summary": FEED_QUALITY_SUMMARY_SQL,
    "fact_feed_reconciliation": FACT_FEED_RECONCILIATION_SQL,
    "land_india_orders": LAND_INDIA_ORDERS_SQL,
    "land_india_order_details": LAND_INDIA_ORDER_DETAILS_SQL,
    "land_india_sales_targets": LAND_INDIA_SALES_TARGETS_SQL,
    "land_usa_orders": LAND_USA_ORDERS_SQL,
    "land_uk_orders": LAND_UK_ORDERS_SQL,
    "uk_rejected_lines": UK_REJECTED_LINES_SQL,
    "uk_stream_rejects": UK_REJECTED_LINES_SQL,
    "uk_stream_country_totals": UK_STREAM_COUNTRY_TOTALS_SQL,
    "raw_layer_load": RAW_LAYER_LOAD_SQL,
    "curated_layer_refresh": CURATED_LAYER_REFRESH_SQL,
    "layer_row_counts": LAYER_ROW_COUNTS_SQL,
    "full_refresh": FULL_REFRESH_SQL,
    "refresh_restart_after_failure": REFRESH_RESTART_AFTER_FAILURE_SQL,
    "mart_totals_consistency": MART_TOTALS_CONSISTENCY_SQL,
    "basket_product_pairs": BASKET_PRODUCT_PAIRS_SQL,
    "feed_freshness": FEED_FRESHNESS_SQL,
}
