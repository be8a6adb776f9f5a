"""Reference SQL for DuckDB: each query restated from its definition.

These statements run over the landed tables registered as views under
their own names (``pos_tickets``, ``pos_lines``, ``store_directory``,
``export_files``) and state what each job returns, independently of the
Spark plans. Tests compare the Spark result with them. Every statement is
self-contained: the shared cleaning, load and view steps are common table
expressions prepended to the query's own final SELECT.

Where a source file holds two different rows for one key, which one wins is
left open by the load; these statements then break the tie by source file
only, so they are exact on inputs without such rows.
"""

from __future__ import annotations

# White space stripped from both ends of text, as character codes.
_WS_CODES = [32, 9, 10, 13, 12, 11, 28, 29, 30, 31, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288]
_WS = " || ".join(f"chr({c})" for c in _WS_CODES)

_NUMBER = r"-?[0-9]+(\.[0-9]+)?"
_ISO = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?([Zz]|[+-][0-9]{2}:[0-9]{2})?"
_US = r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?"


def _blank(x: str) -> str:
    return f"NULLIF(trim(CAST({x} AS VARCHAR), {_WS}), '')"


def _title(x: str) -> str:
    b = _blank(x)
    return (
        f"CASE WHEN {b} IS NULL THEN NULL ELSE array_to_string(list_transform("
        rf"regexp_extract_all({b}, '(\p{{L}}+|\P{{L}}+)'), lambda r: upper(r[1]) || lower(r[2:])), '') END"
    )


def _money(x: str) -> str:
    b = _blank(x)
    return f"CASE WHEN regexp_full_match({b}, '{_NUMBER}') THEN CAST({b} AS DECIMAL(18,4)) ELSE CAST(0 AS DECIMAL(18,4)) END"


def _opt_money(x: str) -> str:
    return f"CASE WHEN {_blank(x)} IS NULL THEN NULL ELSE {_money(x)} END"


def _int(x: str) -> str:
    b = _blank(x)
    return f"CASE WHEN regexp_full_match({b}, '{_NUMBER}') THEN CAST(trunc(CAST({b} AS DECIMAL(38,10))) AS INTEGER) ELSE 0 END"


def _flag(x: str) -> str:
    return f"coalesce(lower({_blank(x)}) IN ('true', 't', 'yes', 'y', '1'), false)"


def _ts(x: str) -> str:
    """UTC instant as TIMESTAMPTZ."""
    b = _blank(x)
    time_part = rf"regexp_extract({b}, '^.{{10}}.([0-9:.]+)', 1)"
    seconds = f"CASE WHEN length(regexp_extract({time_part}, '^[0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}})?', 0)) = 5 THEN {time_part} || ':00' ELSE {time_part} END"
    zone = f"regexp_extract({b}, '([Zz]|[+-][0-9]{{2}}:[0-9]{{2}})$', 1)"
    zone_text = f"CASE WHEN {zone} = '' OR upper({zone}) = 'Z' THEN '+00:00' ELSE {zone} END"
    iso = f"try_cast(substr({b}, 1, 10) || ' ' || {seconds} || {zone_text} AS TIMESTAMPTZ)"
    us = f"timezone('UTC', try_strptime({b}, ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M']))"
    return (
        f"CASE WHEN regexp_full_match({b}, '{_ISO}') THEN {iso} "
        f"WHEN regexp_full_match({b}, '{_US}') THEN {us} END"
    )


_TICKET_VALUES = f"""
t_values AS (
  SELECT
    {_title('sale_id')} AS sale_id,
    {_ts('ts')} AS ts,
    {_title('location_name')} AS location_name,
    {_title('order_type')} AS order_type,
    {_money('subtotal')} AS subtotal,
    {_money('discount_amount')} AS discount_amount,
    {_money('tax_amount')} AS tax_amount,
    {_money('total')} AS total,
    {_int('number_of_items')} AS number_of_items,
    {_title('staff_id')} AS staff_id,
    {_flag('voided')} AS voided,
    {_flag('refunded')} AS refunded,
    {_title('customer_type')} AS customer_type,
    {_title('original_sale_id')} AS original_sale_id,
    {_opt_money('excise_tax')} AS excise_tax,
    {_opt_money('local_tax')} AS local_tax,
    {_opt_money('state_tax')} AS state_tax,
    source_file,
    file_time,
    sale_id AS raw_sale_id,
    ts AS raw_ts
  FROM pos_tickets
)"""

_BASE_TICKETS = f"""
WITH {_TICKET_VALUES.strip()},
t_clean AS (
  SELECT * EXCLUDE (raw_sale_id, raw_ts) FROM t_values WHERE sale_id IS NOT NULL AND ts IS NOT NULL
),
zones AS (
  SELECT lower(trim(location_name)) AS store_key, max(tz) AS dir_tz FROM store_directory GROUP BY 1
),
t_timed AS (
  SELECT c.*,
    coalesce(z.dir_tz, 'America/New_York') AS tz
  FROM t_clean c LEFT JOIN zones z ON lower(c.location_name) = z.store_key
),
t_cal AS (
  SELECT *,
    timezone(tz, ts) AS ts_local,
    CAST(timezone(tz, ts) AS DATE) AS date,
    CAST(hour(timezone(tz, ts)) AS INTEGER) AS hour,
    dayname(timezone(tz, ts)) AS day_of_week,
    CASE WHEN hour(timezone(tz, ts)) < 12 THEN 'open-noon' WHEN hour(timezone(tz, ts)) < 17 THEN 'noon-5' ELSE '5-close' END AS daypart,
    CAST(floor(epoch_us(ts) / 60000000) AS BIGINT) AS calendar_key
  FROM t_timed
),
t_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY file_time DESC, source_file DESC) AS rn FROM t_cal
),
fact AS (
  SELECT
    sale_id, calendar_key, tz, ts_local, date AS sale_date,
    CAST(CAST('0x' || substr(sha1(coalesce(lower(trim(location_name)), '')), 1, 8) AS BIGINT) % 2147483647 AS INTEGER) AS location_id,
    location_name,
    coalesce(substr(sha1(staff_id), 1, 10), 'unknown') AS staff_key,
    order_type, subtotal, discount_amount, tax_amount,
    CASE WHEN refunded THEN -abs(total) ELSE total END AS total,
    number_of_items, voided, refunded,
    CASE WHEN subtotal = 0 THEN 0.0 ELSE least(greatest(CAST(discount_amount AS DOUBLE) / CAST(subtotal AS DOUBLE), 0.0), 1.0) END AS discount_rate,
    customer_type, original_sale_id, excise_tax, local_tax, state_tax,
    staff_id, date, hour, day_of_week, daypart, source_file AS win_file
  FROM t_ranked WHERE rn = 1
),
sales_view AS (
  SELECT sale_id, calendar_key, tz, ts_local, date, hour, day_of_week, daypart, location_id,
    location_name, staff_key, staff_id, order_type, subtotal, discount_amount, tax_amount, total,
    number_of_items, voided, refunded, discount_rate, customer_type, original_sale_id, excise_tax,
    local_tax, state_tax
  FROM fact
)"""

_LINE_CTES = f"""
l_clean AS (
  SELECT
    {_title('line_item_id')} AS line_item_id,
    {_title('sale_id')} AS sale_id,
    coalesce({_title('product_id')}, coalesce({_title('product_name')}, '')) AS product_id,
    {_title('product_name')} AS product_name,
    {_title('category')} AS category,
    {_int('quantity')} AS quantity,
    {_money('unit_price')} AS unit_price,
    {_money('total')} AS total,
    {_money('discount')} AS discount,
    {_title('promo_name')} AS promo_name,
    CASE WHEN regexp_full_match({_blank('unit_cost')}, '{_NUMBER}') THEN CAST({_blank('unit_cost')} AS DECIMAL(18,4)) END AS unit_cost,
    source_file, file_time
  FROM pos_lines
),
l_keyed AS (
  SELECT *, substr(sha1(product_id), 1, 10) AS product_key FROM l_clean WHERE line_item_id IS NOT NULL
),
line_fact AS (
  SELECT line_item_id, sale_id, product_key, product_id, product_name, category, quantity,
    unit_price, total, discount, promo_name, unit_cost
  FROM (SELECT *, row_number() OVER (PARTITION BY line_item_id ORDER BY file_time DESC, source_file DESC) AS rn FROM l_keyed)
  WHERE rn = 1
),
items_view AS (
  SELECT l.*, s.location_id, s.location_name, s.order_type, s.ts_local, s.date, s.hour, s.daypart,
    s.voided, s.refunded
  FROM line_fact l LEFT JOIN sales_view s ON l.sale_id = s.sale_id
)"""

_BASE = _BASE_TICKETS + "," + _LINE_CTES

_WINDOW = """,
win AS (
  SELECT
    coalesce(greatest(min(date), max(date) - INTERVAL 6 DAY), current_date) AS start_date,
    coalesce(max(date), current_date) AS end_date
  FROM sales_view
),
fs AS (
  SELECT s.* FROM sales_view s, win
  WHERE s.date BETWEEN CAST(win.start_date AS DATE) AND CAST(win.end_date AS DATE)
    AND s.location_name IS NOT NULL AND s.order_type IS NOT NULL AND s.daypart IS NOT NULL
),
fi AS (
  SELECT i.* FROM items_view i WHERE i.sale_id IN (SELECT sale_id FROM fs)
),
nvi AS (
  SELECT * FROM fi WHERE NOT voided
),
prior AS (
  SELECT s.* FROM sales_view s, win
  WHERE s.date BETWEEN CAST(win.start_date - INTERVAL 7 DAY AS DATE) AND CAST(win.end_date - INTERVAL 7 DAY AS DATE)
    AND s.location_name IN (SELECT location_name FROM fs)
    AND s.order_type IN (SELECT order_type FROM fs)
    AND s.daypart IN (SELECT daypart FROM fs)
),
movers AS (
  SELECT product_name, category, CAST(coalesce(sum(total), 0) AS DECIMAL(28,4)) AS net_sales,
    CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
  FROM nvi WHERE product_name IS NOT NULL AND category IS NOT NULL
  GROUP BY product_name, category
),
kpi AS (
  SELECT
    CAST(coalesce(sum(total) FILTER (WHERE NOT voided), 0) AS DECIMAL(28,4)) AS net_sales,
    CAST((SELECT coalesce(sum(total) FILTER (WHERE NOT voided), 0) FROM prior) AS DECIMAL(28,4)) AS net_prev,
    CAST(count(*) AS BIGINT) AS tickets,
    (SELECT coalesce(sum(quantity), 0) FROM fi) AS line_items,
    coalesce(sum(number_of_items) FILTER (WHERE NOT voided), 0) AS ticket_items,
    sum(discount_amount) AS disc, sum(subtotal) AS sub,
    sum(total) FILTER (WHERE discount_rate > 0 AND NOT voided) AS promo_net,
    count(*) FILTER (WHERE discount_rate > 0) AS promo_n,
    sum(total) FILTER (WHERE discount_rate = 0 AND NOT voided) AS nopromo_net,
    count(*) FILTER (WHERE discount_rate = 0) AS nopromo_n,
    count(*) FILTER (WHERE voided) AS voids,
    count(*) FILTER (WHERE refunded) AS refunds
  FROM fs
),
kpi_card AS (
  SELECT
    net_sales, net_prev,
    CASE WHEN net_prev <> 0 THEN CAST(net_sales - net_prev AS DOUBLE) / CAST(net_prev AS DOUBLE) * 100 END AS pct_change,
    tickets,
    CAST(net_sales AS DOUBLE) / tickets AS aov,
    CAST(CASE WHEN line_items = 0 THEN ticket_items ELSE line_items END AS DOUBLE) / tickets AS items_per_ticket,
    CASE WHEN coalesce(sub, 0) = 0 THEN 0.0 ELSE CAST(disc AS DOUBLE) / CAST(sub AS DOUBLE) END AS discount_rate,
    CASE WHEN promo_n = 0 THEN 0.0 ELSE CAST(coalesce(promo_net, 0) AS DOUBLE) / promo_n END AS aov_promo,
    CASE WHEN nopromo_n = 0 THEN 0.0 ELSE CAST(coalesce(nopromo_net, 0) AS DOUBLE) / nopromo_n END AS aov_no_promo,
    CAST(voids AS DOUBLE) / tickets AS void_rate,
    CAST(refunds AS DOUBLE) / tickets AS refund_rate
  FROM kpi WHERE tickets > 0
),
daily AS (
  SELECT date, CAST(count(*) AS BIGINT) AS tickets,
    CAST(count(*) FILTER (WHERE voided) AS BIGINT) AS voids,
    CAST(count(*) FILTER (WHERE refunded) AS BIGINT) AS refunds,
    CAST(count(*) FILTER (WHERE voided) AS DOUBLE) / count(*) AS void_rate,
    CAST(count(*) FILTER (WHERE refunded) AS DOUBLE) / count(*) AS refund_rate
  FROM fs WHERE date IS NOT NULL GROUP BY date
),
hourly AS (
  SELECT hour, CAST(count(*) AS BIGINT) AS tickets,
    CAST(count(*) FILTER (WHERE voided) AS BIGINT) AS voids,
    CAST(count(*) FILTER (WHERE discount_rate > 0) AS BIGINT) AS discounts
  FROM fs GROUP BY hour
)"""

_SD = """,
store_day AS (
  SELECT s.location_name, s.date,
    CAST(coalesce(sum(s.total) FILTER (WHERE NOT s.voided), 0) AS DECIMAL(28,4)) AS net_sales,
    CAST(count(*) AS BIGINT) AS tickets,
    coalesce(sum(li.q), 0) AS line_items,
    coalesce(sum(s.number_of_items) FILTER (WHERE NOT s.voided), 0) AS ticket_items,
    sum(s.discount_amount) AS disc, sum(s.subtotal) AS sub,
    CAST(count(*) FILTER (WHERE s.voided) AS BIGINT) AS voids,
    CAST(count(*) FILTER (WHERE s.refunded) AS BIGINT) AS refunds
  FROM sales_view s
  LEFT JOIN (SELECT sale_id, sum(quantity) AS q FROM line_fact GROUP BY sale_id) li ON li.sale_id = s.sale_id
  GROUP BY s.location_name, s.date
),
store_day_kpis AS (
  SELECT location_name, date, net_sales, tickets,
    CAST(CASE WHEN line_items = 0 THEN ticket_items ELSE line_items END AS BIGINT) AS items,
    CAST(net_sales AS DOUBLE) / tickets AS aov,
    CASE WHEN coalesce(sub, 0) = 0 THEN 0.0 ELSE CAST(disc AS DOUBLE) / CAST(sub AS DOUBLE) END AS discount_rate,
    voids, refunds
  FROM store_day
)"""


def _q(body: str, *, lines: bool = True, window: bool = False, store_day: bool = False) -> str:
    head = _BASE if lines else _BASE_TICKETS
    if window:
        head += _WINDOW
    if store_day:
        head += _SD
    return head + "\n" + body.strip()


TICKET_CLEANING = f"""
WITH {_TICKET_VALUES.strip()}
SELECT * EXCLUDE (raw_sale_id, raw_ts) REPLACE (timezone('UTC', ts) AS ts, timezone('UTC', file_time) AS file_time)
FROM t_values WHERE sale_id IS NOT NULL AND ts IS NOT NULL
"""

TICKET_REJECTS = f"""
WITH {_TICKET_VALUES.strip()}
SELECT raw_sale_id AS sale_id, raw_ts AS ts, source_file, timezone('UTC', file_time) AS file_time,
  CASE WHEN {_blank('raw_sale_id')} IS NULL THEN 'missing_sale_id' ELSE 'bad_ts' END AS reason
FROM t_values WHERE {_blank('raw_sale_id')} IS NULL OR ts IS NULL
"""

STORE_LOCAL_CALENDAR = _q("""
SELECT DISTINCT location_name, timezone('UTC', ts) AS ts, tz, ts_local, date, hour, day_of_week, daypart, calendar_key
FROM t_cal
""", lines=False)

SALES_EXPORT_LOAD = _q("""
SELECT sale_id, calendar_key, tz, ts_local, sale_date, location_id, location_name, staff_key,
  order_type, subtotal, discount_amount, tax_amount, total, number_of_items, voided, refunded,
  discount_rate, customer_type, original_sale_id, excise_tax, local_tax, state_tax
FROM fact
""", lines=False)

LINE_EXPORT_LOAD = _q("SELECT * FROM line_fact")

DIM_LOCATION = _q("""
SELECT DISTINCT location_id, location_name, tz FROM fact WHERE location_name IS NOT NULL
""", lines=False)

DIM_CALENDAR = _q("""
SELECT calendar_key, tz,
  date_trunc('minute', timezone(tz, make_timestamptz(calendar_key * 60000000))) AS ts_local,
  CAST(timezone(tz, make_timestamptz(calendar_key * 60000000)) AS DATE) AS date,
  CAST(hour(timezone(tz, make_timestamptz(calendar_key * 60000000))) AS INTEGER) AS hour,
  dayname(timezone(tz, make_timestamptz(calendar_key * 60000000))) AS day_of_week,
  CASE WHEN hour(timezone(tz, make_timestamptz(calendar_key * 60000000))) < 12 THEN 'open-noon'
       WHEN hour(timezone(tz, make_timestamptz(calendar_key * 60000000))) < 17 THEN 'noon-5' ELSE '5-close' END AS daypart
FROM (SELECT DISTINCT calendar_key, tz FROM fact)
""", lines=False)

DIM_STAFF = _q("""
SELECT DISTINCT staff_id, substr(sha1(staff_id), 1, 10) AS staff_key FROM fact WHERE staff_id IS NOT NULL
""", lines=False)

DIM_PRODUCT = _q("""
SELECT product_key, product_id, product_name, category FROM (
  SELECT *, row_number() OVER (PARTITION BY product_key
    ORDER BY file_time DESC, source_file DESC, product_name DESC NULLS LAST, category DESC NULLS LAST) AS rn
  FROM l_keyed)
WHERE rn = 1
""")

SALES_ENRICHED_VIEW = _q("SELECT * FROM sales_view", lines=False)

ITEMS_ENRICHED_VIEW = _q("SELECT * FROM items_view")

STAFF_FREE_SALES_VIEW = _q("SELECT * EXCLUDE (staff_id) FROM sales_view", lines=False)

DEFAULT_DATE_WINDOW = _q("SELECT CAST(start_date AS DATE) AS start_date, CAST(end_date AS DATE) AS end_date FROM win", window=True)

FILTER_OPTIONS = _q("""
SELECT * FROM (
  SELECT DISTINCT 'location_name' AS dimension, location_name AS value FROM sales_view WHERE location_name IS NOT NULL
  UNION SELECT DISTINCT 'order_type', order_type FROM sales_view WHERE order_type IS NOT NULL
  UNION SELECT DISTINCT 'daypart', daypart FROM sales_view WHERE daypart IS NOT NULL
  UNION SELECT DISTINCT 'staff_id', staff_id FROM sales_view WHERE staff_id IS NOT NULL
  UNION SELECT DISTINCT 'category', category FROM items_view WHERE category IS NOT NULL
) ORDER BY dimension, value
""")

FILTER_SALES = _q("""
SELECT sale_id, date, hour, daypart, location_name, order_type, staff_id, subtotal, discount_amount,
  total, number_of_items, voided, refunded, discount_rate FROM fs
""", window=True)

FILTERED_ITEMS = _q("""
SELECT line_item_id, sale_id, product_name, category, quantity, total, discount, promo_name, unit_cost,
  voided, refunded FROM fi
""", window=True)

NON_VOID_ITEMS = _q("""
SELECT line_item_id, sale_id, product_name, category, quantity, total, discount, promo_name, unit_cost FROM nvi
""", window=True)

PRIOR_WEEK_SALES = _q("""
SELECT sale_id, date, location_name, order_type, daypart, total, voided FROM prior
""", window=True)

KPI_SUMMARY = _q("SELECT * FROM kpi_card", window=True)

PROMO_COMPARISON = _q("""
SELECT 'With Promo' AS promo, aov_promo AS aov FROM kpi_card
UNION ALL SELECT 'Without Promo', aov_no_promo FROM kpi_card
""", window=True)

TENDER_MIX = _q("""
SELECT order_type, CAST(count(*) AS BIGINT) AS tickets FROM fs WHERE order_type IS NOT NULL
GROUP BY order_type ORDER BY order_type
""", window=True)

DAILY_EXCEPTIONS = _q("SELECT * FROM daily ORDER BY date", window=True)

EXCEPTION_SPIKES = _q("""
SELECT d.*, d.void_rate > 2 * m.vm AS void_spike, d.refund_rate > 2 * m.rm AS refund_spike
FROM daily d, (SELECT median(void_rate) AS vm, median(refund_rate) AS rm FROM daily) m
ORDER BY date
""", window=True)

HOURLY_ACTIVITY = _q("SELECT * FROM hourly ORDER BY hour", window=True)

HOURLY_ACTIVITY_LONG = _q("""
SELECT hour, 'tickets' AS metric, tickets AS count FROM hourly
UNION ALL SELECT hour, 'voids', voids FROM hourly
UNION ALL SELECT hour, 'discounts', discounts FROM hourly
""", window=True)

PRODUCT_MOVERS = _q("SELECT * FROM movers", window=True)

TOP_MOVERS = _q("SELECT * FROM movers ORDER BY net_sales DESC, product_name, category LIMIT 10", window=True)

BOTTOM_MOVERS = _q("SELECT * FROM movers ORDER BY net_sales ASC, product_name, category LIMIT 10", window=True)

TOP_PROMOTIONS = _q("""
SELECT promo_name, CAST(coalesce(sum(discount), 0) AS DECIMAL(28,4)) AS discount_total, CAST(count(*) AS BIGINT) AS lines
FROM nvi WHERE promo_name IS NOT NULL GROUP BY promo_name
ORDER BY discount_total DESC, promo_name LIMIT 10
""", window=True)

PRODUCT_MARGIN = _q("""
SELECT product_name, category, CAST(coalesce(sum(total), 0) AS DECIMAL(28,4)) AS net_sales,
  CAST(count(*) FILTER (WHERE unit_cost IS NOT NULL) AS BIGINT) AS costed_lines,
  CAST(sum(total - discount - quantity * unit_cost) FILTER (WHERE unit_cost IS NOT NULL) AS DECIMAL(38,4)) AS margin
FROM nvi WHERE product_name IS NOT NULL AND category IS NOT NULL GROUP BY product_name, category
""", window=True)

CATEGORY_PARETO = _q("""
SELECT category, net_sales, share, cum_share, rank,
  coalesce(lag(cum_share) OVER (ORDER BY rank), 0.0) < 0.8 AS core
FROM (
  SELECT category, net_sales, share,
    sum(share) OVER (ORDER BY net_sales DESC, category ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_share,
    CAST(row_number() OVER (ORDER BY net_sales DESC, category ASC) AS INTEGER) AS rank
  FROM (
    SELECT category, CAST(sum(net_sales) AS DECIMAL(38,4)) AS net_sales,
      CAST(sum(net_sales) AS DOUBLE) / CAST((SELECT sum(net_sales) FROM movers) AS DOUBLE) AS share
    FROM movers GROUP BY category
  )
  WHERE (SELECT sum(net_sales) FROM movers) <> 0
)
ORDER BY rank
""", window=True)

CUSTOMER_TYPE_MIX = _q("""
SELECT customer_type, CAST(count(*) AS BIGINT) AS tickets,
  CAST(coalesce(sum(total) FILTER (WHERE NOT voided), 0) AS DECIMAL(28,4)) AS net_sales
FROM fs GROUP BY customer_type
""", window=True)

TAX_TOTALS = _q("""
SELECT
  CAST(coalesce(sum(CASE WHEN refunded THEN -tax_amount ELSE tax_amount END), 0) AS DECIMAL(28,4)) AS tax_amount,
  CAST(sum(CASE WHEN refunded THEN -excise_tax ELSE excise_tax END) AS DECIMAL(28,4)) AS excise_tax,
  CAST(sum(CASE WHEN refunded THEN -local_tax ELSE local_tax END) AS DECIMAL(28,4)) AS local_tax,
  CAST(sum(CASE WHEN refunded THEN -state_tax ELSE state_tax END) AS DECIMAL(28,4)) AS state_tax,
  CAST(count(*) FILTER (WHERE excise_tax IS NOT NULL AND local_tax IS NOT NULL AND state_tax IS NOT NULL) AS BIGINT) AS tickets_with_parts
FROM fs WHERE NOT voided
""", window=True)

COMPLIANCE_ISSUES = _q("""
SELECT sale_id, 'negative_total' AS issue, location_name, date, total FROM sales_view WHERE total < 0 AND NOT refunded
UNION ALL
SELECT sale_id, 'tax_mismatch', location_name, date, total FROM sales_view
  WHERE abs(abs(total) - abs(subtotal - discount_amount + tax_amount)) > 0.01
UNION ALL
SELECT sale_id, 'orphan_refund', location_name, date, total FROM sales_view
  WHERE refunded AND original_sale_id IS NOT NULL AND original_sale_id NOT IN (SELECT sale_id FROM sales_view)
""", lines=False)

STORE_DAY_KPIS = _q("SELECT * FROM store_day_kpis", store_day=True)

STORE_WEEK_OVER_WEEK = _q("""
, weekly AS (
  SELECT location_name, CAST(date_trunc('week', date) AS DATE) AS week_start,
    CAST(coalesce(sum(total) FILTER (WHERE NOT voided), 0) AS DECIMAL(28,4)) AS net_sales
  FROM sales_view WHERE location_name IS NOT NULL GROUP BY 1, 2
)
SELECT w.location_name, w.week_start, w.net_sales, CAST(coalesce(p.net_sales, 0) AS DECIMAL(28,4)) AS net_prev,
  CASE WHEN coalesce(p.net_sales, 0) <> 0 THEN CAST(w.net_sales - p.net_sales AS DOUBLE) / CAST(p.net_sales AS DOUBLE) * 100 END AS pct_change
FROM weekly w LEFT JOIN weekly p ON p.location_name = w.location_name AND p.week_start = CAST(w.week_start - INTERVAL 7 DAY AS DATE)
""", lines=False)

DAYPART_SALES = _q("""
SELECT location_name, daypart, CAST(coalesce(sum(total) FILTER (WHERE NOT voided), 0) AS DECIMAL(28,4)) AS net_sales,
  CAST(count(*) AS BIGINT) AS tickets
FROM sales_view WHERE location_name IS NOT NULL GROUP BY 1, 2
""", lines=False)

STAFF_EXCEPTION_RATES = _q("""
SELECT location_name, staff_key, CAST(count(*) AS BIGINT) AS tickets,
  CAST(count(*) FILTER (WHERE voided) AS BIGINT) AS voids,
  CAST(count(*) FILTER (WHERE refunded) AS BIGINT) AS refunds,
  CAST(count(*) FILTER (WHERE discount_rate > 0) AS BIGINT) AS discounted,
  CAST(count(*) FILTER (WHERE voided) AS DOUBLE) / count(*) AS void_rate,
  CAST(count(*) FILTER (WHERE refunded) AS DOUBLE) / count(*) AS refund_rate,
  CAST(count(*) FILTER (WHERE discount_rate > 0) AS DOUBLE) / count(*) AS discount_share
FROM sales_view WHERE staff_key <> 'unknown' GROUP BY 1, 2
""", lines=False)

STORE_HOUR_HEATMAP = _q("""
, cells AS (
  SELECT location_name, day_of_week, hour, CAST(count(*) AS BIGINT) AS tickets,
    CAST(count(*) FILTER (WHERE voided) AS BIGINT) AS voids,
    CAST(count(*) FILTER (WHERE discount_rate > 0) AS BIGINT) AS discounts
  FROM sales_view WHERE location_name IS NOT NULL GROUP BY 1, 2, 3
),
days AS (
  SELECT location_name, day_of_week, CAST(count(DISTINCT date) AS BIGINT) AS days
  FROM sales_view WHERE location_name IS NOT NULL GROUP BY 1, 2
)
SELECT c.*, d.days, CAST(c.tickets AS DOUBLE) / d.days AS avg_tickets
FROM cells c JOIN days d USING (location_name, day_of_week)
""", lines=False)

CATEGORY_DAILY_SALES = _q("""
SELECT location_name, date, category,
  CAST(coalesce(sum(total), 0) AS DECIMAL(28,4)) AS net_sales,
  CAST(coalesce(sum(discount), 0) AS DECIMAL(28,4)) AS discount,
  CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
  CAST(count(*) AS BIGINT) AS lines
FROM items_view WHERE voided = false GROUP BY 1, 2, 3
""")

BASKET_SIZE_DISTRIBUTION = _q("""
SELECT s.location_name, CAST(coalesce(c.n, 0) AS BIGINT) AS lines, CAST(count(*) AS BIGINT) AS tickets,
  CAST(coalesce(sum(s.total), 0) AS DECIMAL(28,4)) AS net_sales
FROM sales_view s LEFT JOIN (SELECT sale_id, count(*) AS n FROM line_fact WHERE sale_id IS NOT NULL GROUP BY 1) c
  ON c.sale_id = s.sale_id
WHERE NOT s.voided AND s.location_name IS NOT NULL
GROUP BY 1, 2
""")

PROMO_AOV_BY_STORE = _q("""
SELECT location_name,
  CAST(count(*) FILTER (WHERE discount_rate > 0) AS BIGINT) AS promo_tickets,
  CASE WHEN count(*) FILTER (WHERE discount_rate > 0) = 0 THEN 0.0 ELSE
    CAST(coalesce(sum(total) FILTER (WHERE discount_rate > 0 AND NOT voided), 0) AS DOUBLE) / count(*) FILTER (WHERE discount_rate > 0) END AS aov_promo,
  CAST(count(*) FILTER (WHERE discount_rate = 0) AS BIGINT) AS no_promo_tickets,
  CASE WHEN count(*) FILTER (WHERE discount_rate = 0) = 0 THEN 0.0 ELSE
    CAST(coalesce(sum(total) FILTER (WHERE discount_rate = 0 AND NOT voided), 0) AS DOUBLE) / count(*) FILTER (WHERE discount_rate = 0) END AS aov_no_promo
FROM sales_view WHERE location_name IS NOT NULL GROUP BY 1
""", lines=False)


CONFLICTING_REEXPORTS = f"""
WITH {_TICKET_VALUES.strip()},
t_clean AS (SELECT * EXCLUDE (raw_sale_id, raw_ts) FROM t_values WHERE sale_id IS NOT NULL AND ts IS NOT NULL),
versions AS (
  SELECT sale_id, count(*) AS versions FROM (
    SELECT DISTINCT sale_id, ts, location_name, order_type, subtotal, discount_amount, tax_amount, total,
      number_of_items, staff_id, voided, refunded, customer_type, original_sale_id, excise_tax, local_tax, state_tax
    FROM t_clean) GROUP BY sale_id
)
SELECT v.sale_id, CAST(v.versions AS BIGINT) AS versions, CAST(count(DISTINCT c.source_file) AS BIGINT) AS files,
  arg_max(c.source_file, (c.file_time, c.source_file)) AS winning_file,
  timezone('UTC', min(c.file_time)) AS first_time, timezone('UTC', max(c.file_time)) AS last_time
FROM versions v JOIN t_clean c USING (sale_id)
WHERE v.versions >= 2
GROUP BY v.sale_id, v.versions
"""

TICKET_LINE_RECONCILIATION = _q("""
, sums AS (
  SELECT sale_id, CAST(sum(total) AS DECIMAL(28,4)) AS line_subtotal, CAST(sum(discount) AS DECIMAL(28,4)) AS line_discount,
    CAST(sum(quantity) AS BIGINT) AS line_items
  FROM line_fact WHERE sale_id IS NOT NULL GROUP BY sale_id
)
SELECT f.sale_id, f.subtotal, s.line_subtotal, f.discount_amount, s.line_discount, f.number_of_items, s.line_items
FROM fact f JOIN sums s USING (sale_id)
WHERE abs(f.subtotal - s.line_subtotal) > 0.01 OR abs(f.discount_amount - s.line_discount) > 0.01
  OR f.number_of_items <> s.line_items
""")

UNKNOWN_STORE_NAMES = _q("""
SELECT location_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT sale_id) AS BIGINT) AS tickets
FROM t_clean
WHERE location_name IS NULL OR lower(location_name) NOT IN (SELECT lower(trim(location_name)) FROM store_directory)
GROUP BY location_name
""", lines=False)

MISSING_STORE_DAYS = _q("""
, span AS (SELECT min(date) AS lo, max(date) AS hi FROM sales_view),
store_days AS (
  SELECT d.store_code, lower(trim(d.location_name)) AS k, CAST(g.day AS DATE) AS date
  FROM store_directory d, span, generate_series(span.lo, span.hi, INTERVAL 1 DAY) g(day)
  WHERE d.opened_on <= CAST(g.day AS DATE) AND (d.closed_on IS NULL OR CAST(g.day AS DATE) < d.closed_on)
)
SELECT store_code, date FROM store_days sd
WHERE NOT EXISTS (SELECT 1 FROM sales_view s WHERE lower(trim(s.location_name)) = sd.k AND s.date = sd.date)
""", lines=False)

LATE_ARRIVALS = _q("""
SELECT location_name, CAST(date_diff('day', date, CAST(timezone('UTC', file_time) AS DATE)) AS INTEGER) AS delay_days,
  CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT sale_id) AS BIGINT) AS tickets
FROM t_cal
WHERE date_diff('day', date, CAST(timezone('UTC', file_time) AS DATE)) >= 2
GROUP BY 1, 2
""", lines=False)

PRODUCT_NAME_CONFLICTS = f"""
WITH rows AS (
  SELECT {_title('line_item_id')} AS line_item_id, {_title('product_id')} AS product_id,
    {_title('product_name')} AS product_name, {_title('category')} AS category
  FROM pos_lines
)
SELECT product_id, list_sort(list_distinct(list(product_name))) AS names,
  list_sort(list_distinct(list(category))) AS categories, CAST(count(*) AS BIGINT) AS lines
FROM rows WHERE line_item_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY product_id
HAVING count(DISTINCT (product_name, category)) > 1
"""

REFUND_CHAIN_ROOTS = _q("""
, walk AS (
  SELECT sale_id AS start_id, original_sale_id AS target, [sale_id] AS seen, CAST(NULL AS VARCHAR) AS root,
    CAST(NULL AS DATE) AS root_date, 0 AS depth, 'go' AS state
  FROM sales_view WHERE refunded AND original_sale_id IS NOT NULL
  UNION ALL
  SELECT w.start_id, s.original_sale_id,
    CASE WHEN s.sale_id IS NULL OR list_contains(w.seen, s.sale_id) THEN w.seen ELSE list_append(w.seen, s.sale_id) END,
    CASE WHEN s.sale_id IS NULL OR list_contains(w.seen, s.sale_id) THEN w.root ELSE s.sale_id END,
    CASE WHEN s.sale_id IS NULL OR list_contains(w.seen, s.sale_id) THEN w.root_date ELSE s.date END,
    CASE WHEN s.sale_id IS NULL OR list_contains(w.seen, s.sale_id) THEN w.depth ELSE w.depth + 1 END,
    CASE WHEN s.sale_id IS NULL THEN 'missing' WHEN list_contains(w.seen, s.sale_id) THEN 'cycle'
         WHEN s.original_sale_id IS NULL THEN 'end' ELSE 'go' END
  FROM walk w LEFT JOIN sales_view s ON s.sale_id = w.target
  WHERE w.state = 'go'
)
SELECT start_id AS sale_id, root AS root_sale_id, CAST(depth AS INTEGER) AS depth, state = 'cycle' AS cycle, root_date
FROM walk WHERE state <> 'go'
""", lines=False).replace("WITH t_values", "WITH RECURSIVE t_values", 1)

PRODUCT_PAIRS = _q("""
, live AS (SELECT DISTINCT l.sale_id, l.product_key FROM line_fact l JOIN fact f ON f.sale_id = l.sale_id WHERE NOT f.voided),
singles AS (SELECT product_key, count(*) AS n FROM live GROUP BY 1),
nb AS (SELECT count(DISTINCT sale_id) AS baskets FROM live),
pairs AS (
  SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS tickets
  FROM live a JOIN live b ON a.sale_id = b.sale_id AND a.product_key < b.product_key
  GROUP BY 1, 2 HAVING count(*) >= 5
)
SELECT p.product_a, p.product_b, CAST(p.tickets AS BIGINT) AS tickets, CAST(sa.n AS BIGINT) AS tickets_a,
  CAST(sb.n AS BIGINT) AS tickets_b, CAST(p.tickets AS DOUBLE) * nb.baskets / (CAST(sa.n AS DOUBLE) * sb.n) AS lift
FROM pairs p JOIN singles sa ON sa.product_key = p.product_a JOIN singles sb ON sb.product_key = p.product_b, nb
""")

CASHIER_SHIFTS = _q("""
, marked AS (
  SELECT *, CASE WHEN calendar_key - lag(calendar_key) OVER w <= 240 THEN 0 ELSE 1 END AS opens
  FROM fact WHERE staff_key <> 'unknown'
  WINDOW w AS (PARTITION BY location_name, staff_key ORDER BY calendar_key, sale_id)
),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY location_name, staff_key ORDER BY calendar_key, sale_id) AS shift FROM marked
)
SELECT location_name, staff_key, min(calendar_key) AS start_key, max(calendar_key) AS end_key, count(*) AS tickets,
  count(*) FILTER (voided) AS voids, count(*) FILTER (refunded) AS refunds, count(*) FILTER (discount_rate > 0) AS discounted,
  coalesce(sum(total) FILTER (NOT voided), 0) AS net_sales,
  count(*) * 60.0 / nullif(max(calendar_key) - min(calendar_key), 0) AS tickets_per_hour
FROM numbered GROUP BY location_name, staff_key, shift
""", lines=False)

PROMO_EFFECTIVENESS = _q("""
, tickets AS (
  SELECT f.sale_id, f.location_name, f.total, f.discount_rate,
    coalesce((SELECT sum(l.quantity) FROM line_fact l WHERE l.sale_id = f.sale_id), 0) AS items
  FROM fact f WHERE NOT f.voided
),
plain AS (
  SELECT location_name, avg(items) AS items, avg(total) AS total FROM tickets
  WHERE discount_rate = 0 AND sale_id NOT IN (SELECT sale_id FROM line_fact WHERE promo_name IS NOT NULL AND sale_id IS NOT NULL)
  GROUP BY 1
),
sold AS (
  SELECT promo_name, sale_id, sum(discount) AS discount FROM line_fact WHERE promo_name IS NOT NULL GROUP BY 1, 2
)
SELECT promo_name, count(*) AS tickets, sum(s.discount) AS discount_total, avg(t.items) AS items_per_ticket,
  avg(p.items) AS base_items_per_ticket, avg(t.total) AS aov, avg(p.total) AS base_aov
FROM sold s JOIN tickets t USING (sale_id) LEFT JOIN plain p ON p.location_name IS NOT DISTINCT FROM t.location_name
GROUP BY 1
""")

STAFF_VIEW_ACCESS = _q("""
SELECT m.manager_login, v.* EXCLUDE (staff_id)
FROM sales_view v JOIN (
  SELECT DISTINCT lower(trim(manager_login)) AS manager_login, lower(trim(location_name)) AS store
  FROM store_managers WHERE revoked_on IS NULL AND trim(manager_login) <> ''
) m ON m.store = lower(trim(v.location_name))
""", lines=False)

_SPIKES = """
, rates AS (
  SELECT location_name, date, CAST(voids AS DOUBLE) / tickets AS void_rate, CAST(refunds AS DOUBLE) / tickets AS refund_rate
  FROM store_day_kpis WHERE location_name IS NOT NULL
),
spikes AS (
  SELECT r.*, median(void_rate) OVER s AS void_median, median(refund_rate) OVER s AS refund_median
  FROM rates r WINDOW s AS (PARTITION BY location_name)
)"""

STORE_DAILY_BRIEF = _q(_SPIKES + """
, checks AS (
  SELECT location_name, date, CAST(total < 0 AND NOT refunded AS INTEGER)
    + CAST(abs(abs(total) - abs(subtotal - discount_amount + tax_amount)) > 0.01 AS INTEGER)
    + CAST(refunded AND original_sale_id IS NOT NULL AND original_sale_id NOT IN (SELECT sale_id FROM fact) AS INTEGER) AS issues
  FROM sales_view
),
products AS (
  SELECT location_name, date, product_name, row_number() OVER (PARTITION BY location_name, date ORDER BY sum(total) DESC, product_name) AS place
  FROM items_view WHERE NOT voided AND product_name IS NOT NULL GROUP BY 1, 2, 3
),
promotions AS (
  SELECT location_name, date, promo_name, row_number() OVER (PARTITION BY location_name, date ORDER BY sum(discount) DESC, promo_name) AS place
  FROM items_view WHERE NOT voided AND promo_name IS NOT NULL GROUP BY 1, 2, 3
)
SELECT k.location_name, k.date, k.net_sales, k.tickets, k.aov, coalesce(b.net_sales, 0) AS net_prev,
  CAST(k.net_sales - b.net_sales AS DOUBLE) / nullif(CAST(b.net_sales AS DOUBLE), 0) * 100 AS pct_change,
  s.void_rate > 2 * s.void_median AS void_spike, s.refund_rate > 2 * s.refund_median AS refund_spike,
  coalesce((SELECT sum(c.issues) FROM checks c WHERE c.location_name = k.location_name AND c.date = k.date), 0) AS issues,
  t.product_name AS top_product, o.promo_name AS top_promotion
FROM store_day_kpis k JOIN spikes s ON s.location_name = k.location_name AND s.date = k.date
LEFT JOIN store_day_kpis b ON b.location_name = k.location_name AND b.date = k.date - 7
LEFT JOIN products t ON t.location_name = k.location_name AND t.date = k.date AND t.place = 1
LEFT JOIN promotions o ON o.location_name = k.location_name AND o.date = k.date AND o.place = 1
""", store_day=True)

SPIKE_THRESHOLD_TUNING = _q(_SPIKES + """
, latest AS (
  SELECT lower(trim(location_name)) AS store, business_date, arg_max(verdict, (reviewed_at, review_id)) AS verdict
  FROM exception_reviews GROUP BY ALL
),
factors AS (SELECT 1 + i / 2 AS f FROM range(19) r(i)),
pairs AS (
  SELECT v.f AS void_factor, r.f AS refund_factor,
    count(*) FILTER (flagged AND verdict = 'incident') AS hits,
    count(*) FILTER (flagged AND verdict IS DISTINCT FROM 'incident') AS false_alarms,
    count(*) FILTER (NOT flagged AND verdict = 'incident') AS misses
  FROM factors v, factors r, LATERAL (
    SELECT void_rate > v.f * void_median OR refund_rate > r.f * refund_median AS flagged, verdict
    FROM spikes s JOIN latest l ON l.store = lower(s.location_name) AND l.business_date = s.date
  ) GROUP BY 1, 2
)
SELECT *, hits / nullif(hits + false_alarms, 0) AS precision, hits / nullif(hits + misses, 0) AS recall,
  row_number() OVER (ORDER BY coalesce(2 * hits / nullif(2 * hits + false_alarms + misses, 0), 0) DESC, void_factor, refund_factor) = 1 AS best
FROM pairs
""", store_day=True)


DOUBLE_RUNG_TICKETS = _q("""
, baskets AS (
  SELECT sale_id, string_agg(product_key || ':' || quantity, ',' ORDER BY product_key) AS basket
  FROM (SELECT sale_id, product_key, sum(quantity) AS quantity FROM line_fact WHERE sale_id IS NOT NULL GROUP BY 1, 2) GROUP BY 1
),
alike AS (
  SELECT f.*, lag(sale_id) OVER w AS previous_sale_id, calendar_key - lag(calendar_key) OVER w AS minutes_apart, lag(staff_key) OVER w AS previous_staff
  FROM fact f JOIN baskets USING (sale_id) WHERE NOT voided AND NOT refunded AND location_name IS NOT NULL
  WINDOW w AS (PARTITION BY location_name, total, basket ORDER BY calendar_key, sale_id)
)
SELECT sale_id, previous_sale_id, location_name, sale_date AS date, total, minutes_apart,
  staff_key = previous_staff AND staff_key <> 'unknown' AS same_cashier
FROM alike WHERE minutes_apart <= 10
""")

REFUND_RECONCILIATION = _q("""
, pairs AS (
  SELECT o.sale_id, o.location_name, o.sale_date AS date, CASE WHEN o.voided OR o.total < 0 THEN 0 ELSE o.total END AS paid,
    abs(r.total) AS amount, r.staff_key = o.staff_key AND r.staff_key <> 'unknown' AS own, r.sale_date AS refund_date
  FROM fact r JOIN fact o ON r.original_sale_id = o.sale_id
  WHERE r.refunded AND NOT r.voided AND r.sale_id <> o.sale_id
)
SELECT sale_id, location_name, date, paid, count(*) AS refunds, sum(amount) AS returned, greatest(sum(amount) - paid, 0) AS excess,
  count(*) FILTER (own) AS own_refunds, max(refund_date) AS last_refund
FROM pairs GROUP BY sale_id, location_name, date, paid
""", lines=False)

# Joins every version to its month's filing day and picks the winner of each (month, sale) anew.
MONTHLY_TAX_RETURNS = _q("""
, months AS (SELECT DISTINCT date_trunc('month', date) AS month FROM t_cal),
picked AS (
  SELECT m.month, t.*, row_number() OVER (PARTITION BY m.month, t.sale_id ORDER BY t.file_time DESC, t.source_file DESC) AS place
  FROM months m JOIN t_cal t ON CAST(t.file_time AS DATE) <= CAST(m.month + INTERVAL 1 MONTH AS DATE) + 19
),
standing AS (
  SELECT month, location_name, true AS filed, voided, refunded, subtotal, discount_amount, tax_amount
  FROM picked WHERE place = 1 AND date_trunc('month', date) = month
  UNION ALL
  SELECT date_trunc('month', sale_date), location_name, false, voided, refunded, subtotal, discount_amount, tax_amount FROM fact
),
stated AS (
  SELECT s.*, CASE WHEN voided THEN 0 WHEN refunded THEN -1 ELSE 1 END AS sign,
    (SELECT min_by(d.state, d.store_code) FROM store_directory d WHERE lower(trim(d.location_name)) = lower(s.location_name)) AS state
  FROM standing s
)
SELECT state, CAST(month AS DATE) AS month,
  coalesce(sum(sign * (subtotal - discount_amount)) FILTER (filed), 0) AS sales_filed, coalesce(sum(sign * tax_amount) FILTER (filed), 0) AS tax_filed,
  coalesce(sum(sign * (subtotal - discount_amount)) FILTER (NOT filed), 0) AS sales_now, coalesce(sum(sign * tax_amount) FILTER (NOT filed), 0) AS tax_now,
  coalesce(sum(sign * tax_amount) FILTER (NOT filed), 0) - coalesce(sum(sign * tax_amount) FILTER (filed), 0) AS tax_due
FROM stated GROUP BY state, month
""", lines=False)

HOURLY_STAFF_COVERAGE = _q("""
, marked AS (
  SELECT *, CASE WHEN calendar_key - lag(calendar_key) OVER w <= 240 THEN 0 ELSE 1 END AS opens
  FROM fact WHERE staff_key <> 'unknown'
  WINDOW w AS (PARTITION BY location_name, staff_key ORDER BY calendar_key, sale_id)
),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY location_name, staff_key ORDER BY calendar_key, sale_id) AS shift FROM marked
),
shifts AS (
  SELECT location_name, staff_key, min(calendar_key) // 60 AS first_hour, max(calendar_key) // 60 AS last_hour FROM numbered GROUP BY 1, 2, shift
),
covered AS (
  SELECT location_name, hour_key, count(DISTINCT staff_key) AS cashiers
  FROM (SELECT location_name, staff_key, unnest(range(first_hour, last_hour + 1)) AS hour_key FROM shifts) GROUP BY 1, 2
),
sold AS (
  SELECT location_name, calendar_key // 60 AS hour_key, any_value(tz) AS tz, count(*) AS tickets, count(*) FILTER (voided) AS voids FROM marked GROUP BY 1, 2
),
zoned AS (SELECT location_name, any_value(tz) AS tz FROM fact GROUP BY 1)
SELECT c.location_name, c.hour_key, CAST(timezone(z.tz, to_timestamp(c.hour_key * 3600)) AS DATE) AS date,
  CAST(hour(timezone(z.tz, to_timestamp(c.hour_key * 3600))) AS INTEGER) AS hour, c.cashiers,
  coalesce(s.tickets, 0) AS tickets, coalesce(s.voids, 0) AS voids, coalesce(s.tickets, 0) / c.cashiers AS tickets_per_cashier
FROM covered c JOIN zoned z ON c.location_name IS NOT DISTINCT FROM z.location_name
LEFT JOIN sold s ON c.location_name IS NOT DISTINCT FROM s.location_name AND c.hour_key = s.hour_key
""", lines=False)


def reference_sql() -> dict[str, str]:
    """Reference statement per query name."""
    return {
        name.lower(): value
        for name, value in globals().items()
        if name.isupper() and not name.startswith("_") and isinstance(value, str)
    }
