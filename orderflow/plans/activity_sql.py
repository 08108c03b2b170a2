"""Independent SQL statements (DuckDB dialect) of what the jobs over orders and events return."""

OPEN_ORDERS_BY_DAY_SQL = """
WITH spans AS (
  SELECT CAST(o_orderdate AS DATE) AS placed, max(CAST(l_shipdate AS DATE)) AS shipped,
         coalesce(bool_or(l_orderkey IS NOT NULL AND l_shipdate IS NULL), false) AS waiting
  FROM orders LEFT JOIN lineitem ON l_orderkey = o_orderkey WHERE o_orderdate IS NOT NULL GROUP BY o_orderkey, o_orderdate),
opened AS (SELECT * FROM spans WHERE waiting OR shipped > placed),
days AS (SELECT CAST(unnest(generate_series(min(placed), greatest(max(placed), max(shipped)), INTERVAL 1 DAY)) AS DATE) AS DAY FROM spans),
changes AS (
  SELECT DAY, (SELECT count(*) FROM opened WHERE placed = DAY) AS OPENED,
         (SELECT count(*) FROM opened WHERE NOT waiting AND shipped = DAY) AS CLOSED FROM days)
SELECT DAY, OPENED, CLOSED, CAST(sum(OPENED - CLOSED) OVER (ORDER BY DAY) AS BIGINT) AS OPEN_ORDERS FROM changes"""

EVENT_SESSIONS_SQL = """
WITH known AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
marked AS (
  SELECT *, CAST(coalesce(ts > lag(ts) OVER w + INTERVAL 30 MINUTE, true) AS INTEGER) AS begins
  FROM known WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM marked)
SELECT user_id AS USER_ID, min(ts) AS SESSION_START, max(ts) AS SESSION_END, count(*) AS EVENTS,
       count(*) FILTER (WHERE event_type = 'purchase') AS PURCHASES
FROM numbered GROUP BY user_id, visit"""
