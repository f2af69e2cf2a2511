"""DuckDB SQL that states independently what several jobs return.

Each constant is a complete query over the feed tables registered as views
under their own names (item_feed, store_feed, holiday_feed,
transaction_feed, unit_sale_feed, file_arrivals, customer).  The tests run
them in DuckDB and compare with the Spark jobs.  Where the jobs fold
deliveries one by one with windows per key, these queries pick the latest
version and the first delivery with plain ranking, so the two do not share
logic.
"""

from __future__ import annotations

RUN_TS = "TIMESTAMP '2022-01-01 00:00:00'"

# -- cleaned feeds -----------------------------------------------------------
_ITEMS_CLEAN = r"""
items_split AS (
  SELECT delivery_id, line_no, received_at, line,
         regexp_full_match(line, '(?:"(?:[^"]|"")*"|[^,"])*(?:,(?:"(?:[^"]|"")*"|[^,"])*)*') AS valid,
         list_transform(
           regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"|[^,"])*)', 1),
           lambda x: nullif(replace(regexp_replace(x, '"((?:[^"]|"")*)"', '\1', 'g'), '""', '"'), '')
         ) AS v
  FROM item_feed WHERE line_no <> 1
),
items_typed AS (
  SELECT delivery_id, line_no, received_at,
         CASE WHEN regexp_full_match(trim(v[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(v[1]) AS BIGINT) END AS item_nbr,
         v[2] AS family,
         regexp_replace(v[3], '[^0-9]', '', 'g') AS class,
         regexp_replace(v[4], '[^0-9]', '', 'g') AS perishable,
         valid AND len(v) = 4 AS four
  FROM items_split
),
items_clean AS (
  SELECT delivery_id, line_no, item_nbr, family, class, perishable, received_at
  FROM items_typed
  WHERE four AND item_nbr > 0
    AND coalesce(length(family), 0) <= 200 AND coalesce(length(class), 0) <= 100
    AND coalesce(length(perishable), 0) <= 20
)"""

_TITLE = "array_to_string(list_transform(string_split(lower({x}), ' '), lambda w: upper(w[1]) || w[2:]), ' ')"

_STORES_CLEAN = r"""
stores_json AS (
  SELECT delivery_id, element_no, received_at,
         json_extract_string(doc, '$.store_nbr') AS store_nbr,
         json_extract_string(doc, '$.city') AS city,
         json_extract_string(doc, '$.state') AS state,
         json_extract_string(doc, '$.type') AS type,
         json_extract_string(doc, '$.cluster') AS cluster
  FROM store_feed
),
stores_typed AS (
  SELECT delivery_id, element_no, received_at,
         TRY_CAST(nullif(regexp_replace(store_nbr, '[^0-9]', '', 'g'), '') AS BIGINT) AS store_nbr,
         """ + _TITLE.format(x="city") + r""" AS city,
         """ + _TITLE.format(x="state") + r""" AS state,
         """ + _TITLE.format(x="type") + r""" AS type,
         nullif(regexp_replace(cluster, '[^0-9]', '', 'g'), '') AS cluster_digits
  FROM stores_json
),
stores_clean AS (
  SELECT delivery_id, element_no, store_nbr, city, state, type,
         CAST(cluster_digits AS DECIMAL(10,1)) AS cluster, received_at
  FROM stores_typed
  WHERE store_nbr IS NOT NULL AND coalesce(length(city), 0) <= 200 AND coalesce(length(state), 0) <= 200
    AND coalesce(length(type), 0) <= 10 AND coalesce(length(cluster_digits), 0) <= 9
)"""

_TRANSACTIONS_CLEAN = r"""
tx_digits AS (
  SELECT delivery_id, date, store_nbr, received_at,
         nullif(regexp_replace(transactions, '[^0-9]', '', 'g'), '') AS d
  FROM transaction_feed
),
tx_clean AS (
  SELECT delivery_id, date, store_nbr, CAST(d AS DECIMAL(15,2)) AS transactions, received_at
  FROM tx_digits WHERE coalesce(length(d), 0) <= 13
)"""

_SALES_CLEAN = r"""
sales_typed AS (
  SELECT delivery_id, id, date, store_nbr, onpromotion, received_at, item_nbr AS raw_item, unit_sales AS raw_sales,
         CASE WHEN regexp_full_match(trim(item_nbr), '[+-]?[0-9]+') THEN TRY_CAST(trim(item_nbr) AS BIGINT) END
           AS item_nbr,
         CASE WHEN regexp_full_match(trim(unit_sales), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(trim(unit_sales) AS DECIMAL(38,5)) END AS wide_sales
  FROM unit_sale_feed
),
sales_clean AS (
  SELECT delivery_id, id, date, store_nbr, item_nbr, CAST(wide_sales AS DECIMAL(15,5)) AS unit_sales,
         onpromotion, received_at
  FROM sales_typed
  WHERE id IS NOT NULL
    AND (raw_item IS NULL OR item_nbr IS NOT NULL)
    AND (raw_sales IS NULL OR (wide_sales IS NOT NULL AND abs(wide_sales) < 10000000000))
    AND coalesce(length(onpromotion), 0) <= 10
)"""

_HOLIDAYS_PICKED = r"""
holiday_ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY delivery_id, date
           ORDER BY CASE locale WHEN 'National' THEN 1 WHEN 'Regional' THEN 2 WHEN 'Local' THEN 3 ELSE 4 END,
                    type COLLATE "C" ASC NULLS LAST, locale COLLATE "C" ASC NULLS LAST,
                    locale_name COLLATE "C" ASC NULLS LAST, description COLLATE "C" ASC NULLS LAST,
                    transferred COLLATE "C" ASC NULLS LAST) AS rk
  FROM holiday_feed
),
holiday_picked AS (
  SELECT delivery_id, date, type, locale, locale_name, description, transferred, received_at
  FROM holiday_ranked WHERE rk = 1 AND type IS NOT NULL AND type <> 'Work Day'
)"""

# -- dimensions built from whole feeds -----------------------------------------
_ITEMS_DIM = r"""
item_versions AS (
  SELECT DISTINCT received_at, delivery_id, item_nbr, coalesce(family, '-') AS family,
         coalesce(class, '-') AS class, coalesce(perishable, '-') AS perishable
  FROM items_clean
),
item_blocked AS (
  SELECT DISTINCT delivery_id FROM item_versions GROUP BY received_at, delivery_id, item_nbr HAVING count(*) > 1
),
item_kept AS (SELECT * FROM item_versions WHERE delivery_id NOT IN (SELECT delivery_id FROM item_blocked)),
item_latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY item_nbr ORDER BY received_at DESC, delivery_id DESC) AS rn
                 FROM item_kept) WHERE rn = 1
),
item_first AS (
  SELECT item_nbr, min(received_at) FILTER (WHERE rn = 1) AS fr, min(delivery_id) FILTER (WHERE rn = 1) AS fd
  FROM (SELECT *, row_number() OVER (PARTITION BY item_nbr ORDER BY received_at, delivery_id) AS rn FROM item_kept)
  GROUP BY item_nbr
),
dim_items AS (
  SELECT row_number() OVER (ORDER BY f.fr, f.fd, l.item_nbr) AS items_id, l.item_nbr, l.family, l.class,
         l.perishable, """ + RUN_TS + r""" AS t_timestamp, '1.0.0.0.DTM_ITEMS' AS t_job_id
  FROM item_latest l JOIN item_first f USING (item_nbr)
)"""

_STORES_DIM = r"""
store_versions AS (
  SELECT DISTINCT received_at, delivery_id, store_nbr, coalesce(city, '-') AS city, coalesce(state, '-') AS state,
         coalesce(type, '-') AS type, cluster
  FROM stores_clean
),
store_blocked AS (
  SELECT DISTINCT delivery_id FROM store_versions GROUP BY received_at, delivery_id, store_nbr HAVING count(*) > 1
),
store_kept AS (SELECT * FROM store_versions WHERE delivery_id NOT IN (SELECT delivery_id FROM store_blocked)),
store_latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY store_nbr ORDER BY received_at DESC, delivery_id DESC) AS rn
                 FROM store_kept) WHERE rn = 1
),
store_first AS (
  SELECT store_nbr, min(received_at) FILTER (WHERE rn = 1) AS fr, min(delivery_id) FILTER (WHERE rn = 1) AS fd
  FROM (SELECT *, row_number() OVER (PARTITION BY store_nbr ORDER BY received_at, delivery_id) AS rn FROM store_kept)
  GROUP BY store_nbr
),
dim_stores AS (
  SELECT row_number() OVER (ORDER BY f.fr, f.fd, l.store_nbr) AS stores_id, l.store_nbr, l.city, l.state, l.type,
         l.cluster, """ + RUN_TS + r""" AS t_timestamp, '1.0.0.0.DTM_STORES' AS t_job_id
  FROM store_latest l JOIN store_first f USING (store_nbr)
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


CLEAN_ITEMS_SQL = _with(_ITEMS_CLEAN) + """
SELECT delivery_id, line_no, item_nbr, family, class, perishable FROM items_clean"""

CLEAN_STORES_SQL = _with(_STORES_CLEAN) + """
SELECT delivery_id, element_no, store_nbr, city, state, type, cluster FROM stores_clean"""

CLEAN_TRANSACTIONS_SQL = _with(_TRANSACTIONS_CLEAN) + """
SELECT delivery_id, date, store_nbr, transactions FROM tx_clean"""

CLEAN_UNIT_SALES_SQL = _with(_SALES_CLEAN) + """
SELECT delivery_id, id, date, store_nbr, item_nbr, unit_sales, onpromotion FROM sales_clean"""

CLEAN_HOLIDAYS_SQL = _with(_HOLIDAYS_PICKED) + """
SELECT delivery_id, date, type, locale, locale_name, description, transferred FROM holiday_picked"""

ITEMS_TO_MART_SQL = _with(_ITEMS_CLEAN, _ITEMS_DIM) + """
SELECT * FROM dim_items"""

STORES_TO_MART_SQL = _with(_STORES_CLEAN, _STORES_DIM) + """
SELECT * FROM dim_stores"""

DAILY_STORE_TRANSACTIONS_SQL = _with(_STORES_CLEAN, _STORES_DIM, _TRANSACTIONS_CLEAN) + """
SELECT CAST(strftime(t.date, '%Y%m%d') AS INTEGER) AS date_id, t.store_nbr,
       coalesce(s.stores_id, -1) AS stores_id, t.transactions
FROM (SELECT date, store_nbr, CAST(sum(transactions) AS DECIMAL(15,2)) AS transactions
      FROM tx_clean GROUP BY date, store_nbr) t
LEFT JOIN dim_stores s ON s.store_nbr = t.store_nbr"""

TRANSACTIONS_TO_MART_SQL = _with(_STORES_CLEAN, _STORES_DIM, _TRANSACTIONS_CLEAN) + """,
tx_sums AS (
  SELECT received_at, delivery_id, date, store_nbr, CAST(sum(transactions) AS DECIMAL(15,2)) AS transactions
  FROM tx_clean GROUP BY received_at, delivery_id, date, store_nbr
),
tx_ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY date, store_nbr ORDER BY received_at DESC, delivery_id DESC) AS last_rn,
    first_value(received_at) OVER (PARTITION BY date, store_nbr ORDER BY received_at, delivery_id) AS fr,
    first_value(delivery_id) OVER (PARTITION BY date, store_nbr ORDER BY received_at, delivery_id) AS fd
  FROM tx_sums
)
SELECT row_number() OVER (ORDER BY fr, fd, t.date, t.store_nbr NULLS FIRST) AS transactions_id,
       CAST(strftime(t.date, '%Y%m%d') AS INTEGER) AS date_id, t.store_nbr, coalesce(s.stores_id, -1) AS stores_id,
       t.transactions, """ + RUN_TS + """ AS t_timestamp, '1.0.0.0.DTM_TRANSACTIONS' AS t_job_id
FROM tx_ranked t LEFT JOIN dim_stores s ON s.store_nbr = t.store_nbr
WHERE last_rn = 1"""

_SALES_FOLD = r"""
sale_versions AS (
  SELECT DISTINCT received_at, delivery_id, id, date, store_nbr, item_nbr, unit_sales, onpromotion FROM sales_clean
),
sale_blocked AS (
  SELECT DISTINCT delivery_id FROM sale_versions GROUP BY received_at, delivery_id, id HAVING count(*) > 1
),
sale_kept AS (SELECT * FROM sale_versions WHERE delivery_id NOT IN (SELECT delivery_id FROM sale_blocked)),
sale_ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY id ORDER BY received_at DESC, delivery_id DESC) AS last_rn,
    first_value(received_at) OVER (PARTITION BY id ORDER BY received_at, delivery_id) AS fr,
    first_value(delivery_id) OVER (PARTITION BY id ORDER BY received_at, delivery_id) AS fd
  FROM sale_kept
)"""

UNIT_SALES_TO_MART_SQL = _with(_STORES_CLEAN, _STORES_DIM, _ITEMS_CLEAN, _ITEMS_DIM, _SALES_CLEAN, _SALES_FOLD) + """
SELECT row_number() OVER (ORDER BY fr, fd, r.id) AS events_id, r.id AS src_id,
       CAST(strftime(r.date, '%Y%m%d') AS INTEGER) AS date_id,
       coalesce(s.stores_id, -1) AS stores_id, coalesce(i.items_id, -1) AS items_id, r.unit_sales,
       coalesce(r.onpromotion, '-') AS onpromotion, """ + RUN_TS + """ AS t_timestamp,
       '1.0.0.0.DTM_EVENTS' AS t_job_id
FROM sale_ranked r
LEFT JOIN dim_stores s ON s.store_nbr = r.store_nbr
LEFT JOIN dim_items i ON i.item_nbr = r.item_nbr
WHERE last_rn = 1"""

SALES_KEY_LOOKUP_SQL = _with(_STORES_CLEAN, _STORES_DIM, _ITEMS_CLEAN, _ITEMS_DIM, _SALES_CLEAN) + """
SELECT r.id AS src_id, CAST(strftime(r.date, '%Y%m%d') AS INTEGER) AS date_id,
       coalesce(s.stores_id, -1) AS stores_id, coalesce(i.items_id, -1) AS items_id, r.unit_sales,
       coalesce(r.onpromotion, '-') AS onpromotion
FROM sales_clean r
LEFT JOIN dim_stores s ON s.store_nbr = r.store_nbr
LEFT JOIN dim_items i ON i.item_nbr = r.item_nbr"""

HOLIDAYS_TO_MART_SQL = _with(_HOLIDAYS_PICKED) + """,
holiday_ok AS (
  SELECT * FROM holiday_picked
  WHERE coalesce(length(type), 0) <= 50 AND coalesce(length(locale), 0) <= 50
    AND coalesce(length(locale_name), 0) <= 50 AND coalesce(length(description), 0) <= 200
    AND coalesce(length(transferred), 0) <= 20
),
last_snapshot AS (
  SELECT delivery_id FROM (SELECT DISTINCT received_at, delivery_id FROM holiday_ok)
  ORDER BY received_at DESC, delivery_id DESC LIMIT 1
),
days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2012-01-01', DATE '2012-01-01' + INTERVAL 3500 DAY,
                                                     INTERVAL 1 DAY) t(d))
SELECT CAST(strftime(d.date, '%Y%m%d') AS INTEGER) AS date_id, d.date, CAST(year(d.date) AS INTEGER) AS year,
       CAST(month(d.date) AS INTEGER) AS month, strftime(d.date, '%b') AS monthname,
       CAST(day(d.date) AS INTEGER) AS day,
       coalesce(h.type, '-') AS type, coalesce(h.locale, '-') AS locale, coalesce(h.locale_name, '-') AS locale_name,
       coalesce(h.description, '-') AS description, coalesce(h.transferred, '-') AS transferred,
       """ + RUN_TS + """ AS t_timestamp, '1.0.0.0.DTM_DATE' AS t_job_id
FROM days d
LEFT JOIN (SELECT * FROM holiday_ok WHERE delivery_id IN (SELECT delivery_id FROM last_snapshot)) h
  ON h.date = d.date"""

TABLE_PREVIEW_SQL = """
SELECT c_name, c_mktsegment, c_acctbal FROM customer ORDER BY c_custkey LIMIT 2"""

SURROGATE_KEYS_SQL = """
WITH firsts AS (
  SELECT id, arg_min(delivery_id, (received_at, delivery_id)) AS first_delivery_id,
         min((received_at, delivery_id)) AS f
  FROM unit_sale_feed WHERE id IS NOT NULL GROUP BY id
)
SELECT id, first_delivery_id, row_number() OVER (ORDER BY f, id) AS sk FROM firsts"""

ORACLE_SQL = {
    "clean_items": CLEAN_ITEMS_SQL,
    "clean_stores": CLEAN_STORES_SQL,
    "clean_transactions": CLEAN_TRANSACTIONS_SQL,
    "clean_unit_sales": CLEAN_UNIT_SALES_SQL,
    "clean_holidays": CLEAN_HOLIDAYS_SQL,
    "daily_store_transactions": DAILY_STORE_TRANSACTIONS_SQL,
    "sales_key_lookup": SALES_KEY_LOOKUP_SQL,
    "table_preview": TABLE_PREVIEW_SQL,
    "surrogate_keys": SURROGATE_KEYS_SQL,
}

ARRIVAL_ROUTING_SQL = r"""
WITH n AS (
  SELECT arrival_id, object_key, event_time, regexp_extract(object_key, '([^/]*)$', 1) AS file_name
  FROM file_arrivals
),
r AS (
  SELECT *, CASE file_name WHEN 'items.csv' THEN 'items' WHEN 'stores.json' THEN 'stores'
                           WHEN 'stores.csv' THEN 'stores_csv' WHEN 'holidays_events.csv' THEN 'holidays'
                           WHEN 'transactions.csv' THEN 'transactions' WHEN 'events.csv' THEN 'unit_sales' END AS feed,
         row_number() OVER (PARTITION BY object_key ORDER BY event_time, arrival_id) AS rn
  FROM n
)
SELECT arrival_id, object_key, file_name, feed,
       CASE WHEN feed IS NOT NULL THEN TRY_CAST(nullif(regexp_extract(object_key, '^landing/([0-9]+)/', 1), '') AS BIGINT) END
         AS delivery_id,
       CASE WHEN feed IS NULL THEN 'ignore' WHEN rn = 1 THEN 'route' ELSE 'repeat' END AS decision
FROM r"""

MOVED_SALES_SQL = _with(_SALES_CLEAN, _SALES_FOLD) + r""",
per_id AS (
  SELECT id,
         arg_min(date, (received_at, delivery_id)) AS first_date,
         arg_max(date, (received_at, delivery_id)) AS final_date,
         count(DISTINCT date) AS versions
  FROM sale_kept GROUP BY id
)
SELECT id, first_date, final_date, CAST(strftime(first_date, '%Y%m') AS INTEGER) AS first_month,
       CAST(strftime(final_date, '%Y%m') AS INTEGER) AS final_month, versions
FROM per_id WHERE first_date IS DISTINCT FROM final_date"""

UNKNOWN_KEY_REPORT_SQL = _with(_STORES_CLEAN, _STORES_DIM, _ITEMS_CLEAN, _ITEMS_DIM, _SALES_CLEAN,
                               _TRANSACTIONS_CLEAN) + r"""
SELECT 'store' AS kind, 'sales' AS fact, store_nbr AS natural_key, count(*) AS fact_rows, min(date) AS first_date,
       max(date) AS last_date
FROM sales_clean WHERE store_nbr IS NULL OR store_nbr NOT IN (SELECT store_nbr FROM dim_stores) GROUP BY store_nbr
UNION ALL
SELECT 'store', 'transactions', store_nbr, count(*), min(date), max(date)
FROM tx_clean WHERE store_nbr IS NULL OR store_nbr NOT IN (SELECT store_nbr FROM dim_stores) GROUP BY store_nbr
UNION ALL
SELECT 'item', 'sales', item_nbr, count(*), min(date), max(date)
FROM sales_clean WHERE item_nbr IS NULL OR item_nbr NOT IN (SELECT item_nbr FROM dim_items) GROUP BY item_nbr"""

CALENDAR_HOLIDAYS_SQL = _with(_HOLIDAYS_PICKED) + """,
last_delivery AS (
  SELECT delivery_id FROM (SELECT DISTINCT received_at, delivery_id FROM holiday_feed)
  ORDER BY received_at DESC, delivery_id DESC LIMIT 1
),
days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2012-01-01', DATE '2012-01-01' + INTERVAL 3500 DAY,
                                                     INTERVAL 1 DAY) t(d))
SELECT CAST(strftime(d.date, '%Y%m%d') AS INTEGER) AS date_id, d.date, CAST(year(d.date) AS INTEGER) AS year,
       CAST(month(d.date) AS INTEGER) AS month, strftime(d.date, '%b') AS monthname,
       CAST(day(d.date) AS INTEGER) AS day,
       coalesce(h.type, '-') AS type, coalesce(h.locale, '-') AS locale, coalesce(h.locale_name, '-') AS locale_name,
       coalesce(h.description, '-') AS description, coalesce(h.transferred, '-') AS transferred
FROM days d
LEFT JOIN (SELECT * FROM holiday_picked WHERE delivery_id IN (SELECT delivery_id FROM last_delivery)) h
  ON h.date = d.date"""

ORACLE_SQL.update({
    "arrival_routing": ARRIVAL_ROUTING_SQL,
    "moved_sales": MOVED_SALES_SQL,
    "unknown_key_report": UNKNOWN_KEY_REPORT_SQL,
    "calendar_holidays": CALENDAR_HOLIDAYS_SQL,
})

# Loads stamp their rows with the time they ran at; these statements are for a run at RUN_TS.
LOAD_SQL = {
    "items_to_mart": ITEMS_TO_MART_SQL,
    "stores_to_mart": STORES_TO_MART_SQL,
    "holidays_to_mart": HOLIDAYS_TO_MART_SQL,
    "transactions_to_mart": TRANSACTIONS_TO_MART_SQL,
    "backfill_fact_transactions": TRANSACTIONS_TO_MART_SQL,
    "unit_sales_to_mart": UNIT_SALES_TO_MART_SQL,
    "backfill_fact_events": UNIT_SALES_TO_MART_SQL,
}
