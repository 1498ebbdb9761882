"""Each report job restated as one plain SQL query over the stored tables.

The statements use DuckDB's dialect and read views named after the tables
(``user_visit_action``, ``ads_log``, ``ad_blacklist``).  They fix the standard
report parameters: days 2026-06-01 to 2026-06-07, funnel 1 to 7, threshold
100, 5-second gate batches and task id ``task-0001``.  The tests run them next
to the DataFrame jobs on small tables and compare the rows; they are a second,
independent statement of each result, not an execution path.
"""

# Typed actions: strict dates and times, -1 and blank text to NULL, id lists
# split on commas with empty tokens dropped.
_TYPED = r"""
typed AS (
  SELECT
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
    user_id, session_id, page_id,
    CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS action_time,
    CASE WHEN regexp_matches(search_keyword, '[^\x00-\x20]') THEN search_keyword END AS search_keyword,
    CASE WHEN click_category_id <> -1 THEN click_category_id END AS click_category_id,
    CASE WHEN click_product_id <> -1 THEN click_product_id END AS click_product_id,
    CASE WHEN regexp_matches(order_category_ids, '[^\x00-\x20]')
         THEN list_filter(string_split(order_category_ids, ','), lambda x: x <> '') END AS order_category_ids,
    CASE WHEN regexp_matches(order_product_ids, '[^\x00-\x20]')
         THEN list_filter(string_split(order_product_ids, ','), lambda x: x <> '') END AS order_product_ids,
    CASE WHEN regexp_matches(pay_category_ids, '[^\x00-\x20]')
         THEN list_filter(string_split(pay_category_ids, ','), lambda x: x <> '') END AS pay_category_ids,
    CASE WHEN regexp_matches(pay_product_ids, '[^\x00-\x20]')
         THEN list_filter(string_split(pay_product_ids, ','), lambda x: x <> '') END AS pay_product_ids,
    city_id
  FROM user_visit_action
),
typed_all AS (SELECT * FROM typed WHERE date IS NOT NULL),
actions AS (SELECT * FROM typed WHERE date BETWEEN DATE '2026-06-01' AND DATE '2026-06-07')
"""

_KIND = """
CASE WHEN click_category_id IS NOT NULL THEN 'click'
     WHEN order_category_ids IS NOT NULL THEN 'order'
     WHEN pay_category_ids IS NOT NULL THEN 'pay'
     ELSE 'none' END
"""

_EVENTS = f"""
kinded AS (SELECT *, {_KIND} AS kind FROM actions),
events AS (
  SELECT unnest(CASE kind WHEN 'click' THEN [CAST(click_category_id AS VARCHAR)]
                          WHEN 'order' THEN order_category_ids
                          WHEN 'pay' THEN pay_category_ids END) AS category_id, kind
  FROM kinded
),
counts AS (
  SELECT category_id,
         CAST(count(*) FILTER (WHERE kind = 'click') AS BIGINT) AS click_count,
         CAST(count(*) FILTER (WHERE kind = 'order') AS BIGINT) AS order_count,
         CAST(count(*) FILTER (WHERE kind = 'pay') AS BIGINT) AS pay_count
  FROM events GROUP BY category_id
),
counts_no_pay AS (
  SELECT category_id, click_count, order_count, CAST(0 AS BIGINT) AS pay_count
  FROM counts WHERE click_count + order_count > 0
),
top AS (
  SELECT * FROM counts
  ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id ASC LIMIT 10
),
top_no_pay AS (
  SELECT * FROM counts_no_pay ORDER BY click_count DESC, order_count DESC, category_id ASC LIMIT 10
)
"""

_SESSIONS = """
clicks AS (
  SELECT CAST(click_category_id AS VARCHAR) AS category_id, session_id
  FROM actions WHERE click_category_id IS NOT NULL
),
session_counts AS (
  SELECT category_id, session_id, CAST(count(*) AS BIGINT) AS click_count
  FROM clicks GROUP BY category_id, session_id
)
"""


def _top_sessions(top: str) -> str:
    return f"""
SELECT category_id, session_id, click_count FROM (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id) AS rn
  FROM session_counts WHERE category_id IN (SELECT category_id FROM {top})
) WHERE rn <= 10
"""


_STEPS = """
timed AS (SELECT session_id, action_time, page_id FROM actions WHERE action_time IS NOT NULL),
steps AS (
  SELECT session_id, action_time AS from_time, page_id AS from_page,
         lead(action_time) OVER w AS to_time, lead(page_id) OVER w AS to_page
  FROM timed WINDOW w AS (PARTITION BY session_id ORDER BY action_time, page_id)
),
transitions AS (SELECT * FROM steps WHERE to_page IS NOT NULL)
"""

# Parsed clicks: five or more space-separated fields and a time in range.
_CLICKS = """
msgs AS (SELECT *, string_split(value, ' ') AS f FROM ads_log),
checked AS (
  SELECT *, CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS ms
  FROM msgs
),
judged AS (
  SELECT *, CASE WHEN value IS NULL THEN 'null'
                 WHEN len(f) < 5 THEN 'fields'
                 WHEN ms IS NULL OR ms < -62135596800000 OR ms > 253402300799999 THEN 'time'
            END AS reason
  FROM checked
),
clicks AS (
  SELECT kafka_partition, kafka_offset, make_timestamp(ms * 1000) AS ts,
         f[2] AS area, f[3] AS city, f[4] AS userid, f[5] AS adid,
         ms, CAST(make_timestamp(ms * 1000) AS DATE) AS date,
         ms - (((ms % 10000) + 10000) % 10000) AS bucket_ms,
         epoch_us(arrival_ts) // 1000 AS arrival_ms
  FROM judged WHERE reason IS NULL
)
"""

_GATE = """
open AS (
  SELECT c.*, arrival_ms // 5000 AS batch FROM clicks c
  WHERE NOT EXISTS (SELECT 1 FROM ad_blacklist b WHERE b.userid = c.userid)
),
per_batch AS (SELECT date, adid, userid, batch, count(*) AS n FROM open GROUP BY ALL),
cumulative AS (
  SELECT *, sum(n) OVER (PARTITION BY date, adid, userid ORDER BY batch
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
  FROM per_batch
),
ban_batch AS (SELECT userid, min(batch) AS ban_batch FROM cumulative WHERE total >= 100 GROUP BY userid),
admitted AS (
  SELECT o.* FROM open o LEFT JOIN ban_batch USING (userid)
  WHERE ban_batch IS NULL OR batch <= ban_batch
),
gate_counters AS (
  SELECT date, adid, userid, CAST(count(*) AS BIGINT) AS click_count FROM admitted GROUP BY ALL
)
"""

_AREA = """
area_counts AS (
  SELECT date, area, adid, CAST(count(*) AS BIGINT) AS click_count FROM clicks GROUP BY ALL
),
ranked_ads AS (
  SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY date, area ORDER BY click_count DESC, adid) AS BIGINT) AS rank
    FROM area_counts
  ) WHERE rank <= 3
),
ads_json AS (
  SELECT date, area,
         '{' || string_agg(to_json(adid) || ':' || CAST(click_count AS VARCHAR), ',' ORDER BY rank) || '}' AS ads_json
  FROM ranked_ads GROUP BY date, area
)
"""

_BANS = """
banned AS (
  SELECT DISTINCT userid FROM (
    SELECT date, adid, userid FROM clicks GROUP BY ALL HAVING count(*) >= 100
  )
),
members AS (SELECT userid FROM ad_blacklist UNION SELECT userid FROM banned)
"""


def _trend(window_ms: int, slide_ms: int, bucket_ms: int) -> str:
    return f"""
WITH {_CLICKS},
b AS (
  SELECT ms - (((ms % {bucket_ms}) + {bucket_ms}) % {bucket_ms}) AS b, count(*) AS c
  FROM clicks GROUP BY 1
)
SELECT make_timestamp((b + k * {slide_ms}) * 1000) AS window_end,
       make_timestamp(b * 1000) AS bucket_start, CAST(c AS BIGINT) AS click_count
FROM b, range(1, {window_ms // slide_ms + 1}) AS r(k)
"""


ACTIONS_IN_RANGE = f"WITH {_TYPED} SELECT * FROM actions"

PUBLISHED_ACTIONS = f"WITH {_TYPED} SELECT * FROM typed_all"

UNPARSEABLE_ACTIONS = r"""
SELECT date, session_id, page_id, action_time FROM user_visit_action
WHERE action_time IS NULL
   OR NOT regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
   OR try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NULL
"""

ACTION_KIND_COUNTS = f"""
WITH {_TYPED}
SELECT date, {_KIND} AS kind, CAST(count(*) AS BIGINT) AS actions FROM typed_all GROUP BY ALL
"""

CATEGORY_EVENTS = f"WITH {_TYPED}, {_EVENTS} SELECT category_id, kind FROM events"

CATEGORY_KIND_COUNTS = f"""
WITH {_TYPED}, {_EVENTS}
SELECT category_id, kind, CAST(count(*) AS BIGINT) AS n FROM events GROUP BY ALL
"""

CATEGORY_COUNTS = f"WITH {_TYPED}, {_EVENTS} SELECT * FROM counts"

TOP_CATEGORIES = f"WITH {_TYPED}, {_EVENTS} SELECT * FROM top"

TOP_CATEGORIES_WITHOUT_PAYMENTS = f"WITH {_TYPED}, {_EVENTS} SELECT * FROM top_no_pay"

CATEGORY_SESSION_CLICKS = f"WITH {_TYPED}, {_SESSIONS} SELECT * FROM session_counts"

TOP_SESSIONS = f"WITH {_TYPED}, {_EVENTS}, {_SESSIONS} {_top_sessions('top')}"

TOP_SESSIONS_WITHOUT_PAYMENTS = f"WITH {_TYPED}, {_EVENTS}, {_SESSIONS} {_top_sessions('top_no_pay')}"

CATEGORY_TOP10_RECORDS = f"""
WITH {_TYPED}, {_EVENTS}
SELECT 'task-0001' AS taskId, category_id, click_count, order_count, pay_count FROM top
"""

CATEGORY_TOP10_SESSION_RECORDS = f"""
WITH {_TYPED}, {_EVENTS}, {_SESSIONS}, ts AS ({_top_sessions('top')})
SELECT 'task-0001' AS taskId, category_id AS categoryId, session_id AS sessionId,
       click_count AS clickCount FROM ts
"""

PAGE_VIEWS = f"""
WITH {_TYPED} SELECT page_id, CAST(count(*) AS BIGINT) AS page_views FROM actions GROUP BY page_id
"""

PAGE_TRANSITIONS = f"WITH {_TYPED}, {_STEPS} SELECT * FROM transitions"

PAGE_TRANSITION_COUNTS = f"""
WITH {_TYPED}, {_STEPS}
SELECT from_page, to_page, CAST(count(*) AS BIGINT) AS transitions FROM transitions GROUP BY ALL
"""

PAGE_CONVERSION = f"""
WITH {_TYPED}, {_STEPS},
funnel AS (SELECT * FROM (VALUES (1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (6, 7)) AS s(a, b)),
tc AS (
  SELECT from_page, to_page, CAST(count(*) AS BIGINT) AS transitions FROM transitions
  JOIN funnel ON from_page = a AND to_page = b GROUP BY ALL
),
pv AS (SELECT page_id, CAST(count(*) AS BIGINT) AS page_views FROM actions GROUP BY page_id)
SELECT from_page, to_page, transitions, page_views,
       CAST(transitions AS DOUBLE) / page_views AS rate
FROM tc JOIN pv ON pv.page_id = tc.from_page
"""

ACTION_DWELL = f"""
WITH {_TYPED}, {_STEPS}
SELECT session_id, from_page AS page_id, from_time AS action_time,
       CAST(epoch_ms(to_time) - epoch_ms(from_time) AS BIGINT) AS dwell_ms
FROM transitions
"""

PAGE_DWELL = f"""
WITH {_TYPED}, {_STEPS}
SELECT from_page AS page_id,
       CAST(floor(sum(epoch_ms(to_time) - epoch_ms(from_time)) / count(*)) AS BIGINT) AS avg_dwell_ms
FROM transitions GROUP BY from_page
"""

PARSED_CLICKS = f"""
WITH {_CLICKS}
SELECT kafka_partition, kafka_offset, ts, area, city, userid, adid FROM clicks
"""

CLICK_REJECTS = f"""
WITH {_CLICKS}
SELECT kafka_partition, kafka_offset, value, reason FROM judged WHERE reason IS NOT NULL
"""

DAILY_USER_AD_COUNTS = f"""
WITH {_CLICKS}
SELECT date, adid, userid, CAST(count(*) AS BIGINT) AS click_count FROM clicks GROUP BY ALL
"""

BAN_TRIGGERS = f"""
WITH {_CLICKS}
SELECT date, adid, userid, CAST(count(*) AS BIGINT) AS click_count FROM clicks
GROUP BY ALL HAVING count(*) >= 100
"""

CLICK_BLACKLIST = f"WITH {_CLICKS}, {_BANS} SELECT userid FROM banned"

BLACKLIST_MEMBERS = f"WITH {_CLICKS}, {_BANS} SELECT userid FROM members"

BLACKLIST_SET_RECORDS = f"WITH {_CLICKS}, {_BANS} SELECT 'blacklist' AS key, userid AS member FROM members"

DROP_BLACKLISTED = f"""
WITH {_CLICKS}
SELECT kafka_partition, kafka_offset, ts, area, city, userid, adid FROM clicks c
WHERE NOT EXISTS (SELECT 1 FROM ad_blacklist b WHERE b.userid = c.userid)
"""

CITY_AD_COUNTS = f"""
WITH {_CLICKS}
SELECT date, area, city, adid, CAST(count(*) AS BIGINT) AS click_count FROM clicks GROUP BY ALL
"""

CITY_AD_COUNTER_RECORDS = f"""
WITH {_CLICKS}
SELECT 'date:area:city:ads' AS key,
       CAST(date AS VARCHAR) || '_' || area || '_' || city || '_' || adid AS field,
       CAST(count(*) AS BIGINT) AS value
FROM clicks GROUP BY ALL
"""

AREA_AD_COUNTS = f"WITH {_CLICKS}, {_AREA} SELECT * FROM area_counts"

TOP_ADS = f"WITH {_CLICKS}, {_AREA} SELECT date, area, adid, click_count, rank FROM ranked_ads"

TOP_ADS_JSON = f"WITH {_CLICKS}, {_AREA} SELECT * FROM ads_json"

TOP3_HASH_RECORDS = f"""
WITH {_CLICKS}, {_AREA}
SELECT 'top3_ads_per_day:' || CAST(date AS VARCHAR) AS key, area AS field, ads_json AS value FROM ads_json
"""

CLICK_BUCKETS = f"""
WITH {_CLICKS}
SELECT make_timestamp(bucket_ms * 1000) AS bucket_start, CAST(count(*) AS BIGINT) AS click_count
FROM clicks GROUP BY bucket_ms
"""

CLICK_TREND = _trend(60_000, 10_000, 10_000)

CLICK_TREND_HOURLY = _trend(3_600_000, 600_000, 600_000)

CLICK_TREND_BY_ARRIVAL = f"""
WITH {_CLICKS},
slots AS (
  SELECT arrival_ms - (((arrival_ms % 10000) + 10000) % 10000) AS a, bucket_ms, count(*) AS n
  FROM clicks GROUP BY ALL
)
SELECT make_timestamp((a + k * 10000) * 1000) AS window_end,
       make_timestamp(bucket_ms * 1000) AS bucket_start, CAST(sum(n) AS BIGINT) AS click_count
FROM slots, range(1, 7) AS r(k) GROUP BY ALL
"""

GATE_CLICK_COUNTERS = f"WITH {_CLICKS}, {_GATE} SELECT * FROM gate_counters"

ADMITTED_CLICKS = f"""
WITH {_CLICKS}, {_GATE}
SELECT kafka_partition, kafka_offset, ts, area, city, userid, adid FROM admitted
"""

GATE_CLICK_BANS = f"""
WITH {_CLICKS}, {_GATE}
SELECT userid, CAST(NULL AS TIMESTAMP) AS banned_from FROM ad_blacklist
UNION ALL
SELECT userid, make_timestamp((ban_batch + 1) * 5000 * 1000) AS banned_from FROM ban_batch
"""

USER_AD_COUNTER_RECORDS = f"""
WITH {_CLICKS}, {_GATE}
SELECT 'date:ads:user:click' AS key,
       CAST(date AS VARCHAR) || '_' || adid || '_' || userid AS field,
       CAST(sum(click_count) AS BIGINT) AS value
FROM gate_counters GROUP BY ALL
"""

_ORDERS = f"""
kinded AS (SELECT *, {_KIND} AS kind FROM actions),
orders AS (
  SELECT row_number() OVER () AS id, user_id, list_distinct(list_filter(
           [regexp_replace(x, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') for x in order_product_ids], lambda x: x <> '')) AS products
  FROM kinded WHERE kind = 'order'
),
items AS (SELECT id, user_id, unnest(products) AS product_id FROM orders),
companions AS (
  SELECT * FROM (
    SELECT a.product_id, b.product_id AS other_product_id, count(*) AS order_count,
           row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id) AS rank
    FROM items a JOIN items b ON a.id = b.id AND a.product_id <> b.product_id GROUP BY a.product_id, b.product_id
  ) WHERE rank <= 10
)
"""

ALSO_ORDERED = f"""
WITH {_TYPED}, {_ORDERS}
SELECT product_id, rank, other_product_id, order_count FROM companions
"""

PRODUCT_SUGGESTIONS = f"""
WITH {_TYPED}, {_ORDERS},
owned AS (SELECT DISTINCT user_id, product_id FROM items),
scores AS (
  SELECT user_id, other_product_id AS product_id, CAST(sum(11 - rank) AS BIGINT) AS score
  FROM owned JOIN companions USING (product_id) GROUP BY ALL
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS rank, product_id, score
FROM scores ANTI JOIN owned USING (user_id, product_id) QUALIFY rank <= 10
"""

SESSION_SUMMARY = f"""
WITH {_TYPED}, kinded AS (SELECT *, {_KIND} AS kind FROM actions)
SELECT session_id, min(user_id) AS user_id, min(action_time) AS started_at, max(action_time) AS ended_at,
       first(page_id ORDER BY action_time, page_id) FILTER (WHERE action_time IS NOT NULL) AS entry_page,
       first(page_id ORDER BY action_time DESC, page_id DESC) FILTER (WHERE action_time IS NOT NULL) AS exit_page,
       count(*) AS page_views, count(*) FILTER (WHERE kind = 'click') AS clicks,
       count(*) FILTER (WHERE kind = 'order') AS orders, count(*) FILTER (WHERE kind = 'pay') AS payments
FROM kinded GROUP BY session_id
"""

SEARCH_CLICK_THROUGH = f"""
WITH {_TYPED},
searches AS (
  SELECT session_id, action_time,
         lower(regexp_replace(search_keyword, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS term
  FROM actions WHERE search_keyword IS NOT NULL AND action_time IS NOT NULL
),
spans AS (
  SELECT session_id, action_time, lead(action_time) OVER (PARTITION BY session_id ORDER BY action_time) AS until
  FROM (SELECT DISTINCT session_id, action_time FROM searches)
),
clicks AS (
  SELECT DISTINCT session_id, action_time AS at FROM actions WHERE click_category_id IS NOT NULL AND action_time IS NOT NULL
),
clicked AS (
  SELECT DISTINCT s.session_id, s.action_time FROM spans s
  JOIN clicks c ON c.session_id = s.session_id AND c.at >= s.action_time AND (s.until IS NULL OR c.at < s.until)
)
SELECT term, count(*) AS searches, count(c.session_id) AS clicked_searches, count(c.session_id) / count(*) AS rate
FROM searches LEFT JOIN clicked c USING (session_id, action_time) GROUP BY term
"""

CATEGORY_PURCHASE_FUNNEL = f"""
WITH {_TYPED}, kinded AS (SELECT *, {_KIND} AS kind FROM actions WHERE action_time IS NOT NULL),
events AS (
  SELECT user_id, action_time AS moment, kind,
         unnest(CASE kind WHEN 'click' THEN [CAST(click_category_id AS VARCHAR)]
                          WHEN 'order' THEN order_category_ids WHEN 'pay' THEN pay_category_ids END) AS category_id
  FROM kinded
),
clicked AS (SELECT user_id, category_id, min(moment) AS moment FROM events WHERE kind = 'click' GROUP BY ALL),
ordered AS (
  SELECT user_id, category_id, min(e.moment) AS moment FROM events e JOIN clicked c USING (user_id, category_id)
  WHERE kind = 'order' AND e.moment >= c.moment GROUP BY ALL
),
paid AS (
  SELECT DISTINCT user_id, category_id, true AS paid FROM events e JOIN ordered o USING (user_id, category_id)
  WHERE kind = 'pay' AND e.moment >= o.moment
)
SELECT category_id, count(*) AS clicked_users, count(o.moment) AS ordered_users, count(paid) AS paid_users
FROM clicked LEFT JOIN ordered o USING (user_id, category_id) LEFT JOIN paid USING (user_id, category_id)
GROUP BY category_id
"""

AD_ORDER_CREDITS = f"""
WITH {_TYPED}, {_CLICKS},
kinded AS (SELECT *, {_KIND} AS kind FROM actions WHERE action_time IS NOT NULL),
orders AS (SELECT row_number() OVER () AS id, CAST(user_id AS VARCHAR) AS userid, action_time FROM kinded WHERE kind = 'order'),
credited AS (
  SELECT first(adid ORDER BY ts DESC, adid) AS adid
  FROM orders o JOIN clicks c ON c.userid = o.userid AND c.ts <= o.action_time AND c.ts > o.action_time - INTERVAL 24 HOUR
  GROUP BY o.id
)
SELECT adid, click_count, coalesce(order_count, 0) AS order_count
FROM (SELECT adid, count(*) AS click_count FROM clicks GROUP BY adid)
LEFT JOIN (SELECT adid, count(*) AS order_count FROM credited GROUP BY adid) USING (adid)
"""

CLICK_BURSTS = f"""
WITH {_CLICKS},
marked AS (
  SELECT userid, adid, ts, CASE WHEN ts <= lag(ts) OVER w + INTERVAL 10 MINUTE THEN 0 ELSE 1 END AS starts
  FROM clicks WINDOW w AS (PARTITION BY userid, adid ORDER BY ts)
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY userid, adid ORDER BY ts ROWS UNBOUNDED PRECEDING) AS burst FROM marked
)
SELECT userid, adid, min(ts) AS burst_start, max(ts) AS burst_end, count(*) AS click_count
FROM numbered GROUP BY userid, adid, burst HAVING count(*) >= 100
"""

TRAFFIC_REPORT = f"""
WITH {_TYPED}, kinded AS (SELECT a.*, {_KIND} AS kind, c.area FROM actions a LEFT JOIN city_info c USING (city_id))
SELECT ['day_area', 'day', 'area', 'total'][grouping(date, area) + 1] AS level, date, area,
       count(DISTINCT session_id) AS visits, count(DISTINCT user_id) AS visitors,
       count(DISTINCT user_id) FILTER (WHERE kind = 'pay') AS buyers, count(*) AS page_views,
       count(*) FILTER (WHERE kind = 'click') AS clicks, count(*) FILTER (WHERE kind = 'order') AS orders,
       count(*) FILTER (WHERE kind = 'pay') AS payments
FROM kinded GROUP BY GROUPING SETS ((date, area), (date), (area), ())
"""

USER_RETENTION = f"""
WITH {_TYPED},
days AS (SELECT DISTINCT user_id, CAST(action_time AS DATE) AS day FROM typed_all WHERE action_time IS NOT NULL),
firsts AS (SELECT user_id, min(day) AS first_day FROM days GROUP BY user_id),
sizes AS (SELECT first_day, count(*) AS new_users FROM firsts GROUP BY first_day)
SELECT first_day, day - first_day AS days_later, new_users, count(*) AS active_users, count(*) / new_users AS rate
FROM days JOIN firsts USING (user_id) JOIN sizes USING (first_day) GROUP BY first_day, day, new_users
"""

AD_AUDIENCE = f"""
WITH {_CLICKS},
users AS (
  SELECT CAST(user_id AS VARCHAR) AS userid, age,
         nullif(lower(regexp_replace(gender, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')), '') AS gender
  FROM user_info
)
SELECT adid, gender, CASE WHEN age >= 1 THEN age // 10 * 10 END AS age_from,
       count(*) AS click_count, count(DISTINCT userid) AS user_count
FROM clicks LEFT JOIN users USING (userid) GROUP BY ALL
"""

BILLABLE_CLICKS = f"""
WITH {_CLICKS}, {_BANS},
copies AS (SELECT date, adid, ts, userid, count(*) AS n FROM clicks GROUP BY ALL)
SELECT date, adid, CAST(sum(n) AS BIGINT) AS click_count,
       count(*) FILTER (WHERE userid NOT IN (SELECT userid FROM members)) AS billable_count
FROM copies GROUP BY date, adid
"""

UNPAID_ORDERS = f"""
WITH {_TYPED},
kinded AS (SELECT *, {_KIND} AS kind FROM typed_all WHERE action_time IS NOT NULL),
named AS (
  SELECT user_id, kind, action_time AS moment, regexp_replace(
           unnest(CASE kind WHEN 'order' THEN order_product_ids WHEN 'pay' THEN pay_product_ids END),
           '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS product_id
  FROM kinded
)
SELECT DISTINCT user_id, product_id, moment AS ordered_at FROM named o
WHERE kind = 'order' AND product_id <> '' AND NOT EXISTS (
  SELECT 1 FROM named p WHERE p.kind = 'pay' AND p.user_id = o.user_id AND p.product_id = o.product_id
    AND p.moment >= o.moment AND p.moment <= o.moment + INTERVAL 30 MINUTE)
"""

# The stored table with its times repaired and each row under its own day.
DAILY_ACTION_LOAD = rf"""
WITH readable AS (
  SELECT *, try_strptime(translate(regexp_replace(action_time, '\.[0-9]+$', ''), '/T', '- '), '%Y-%m-%d %H:%M:%S') AS moment
  FROM main.user_visit_action
  WHERE regexp_full_match(action_time, '[0-9]{{4}}[-/][0-9]{{1,2}}[-/][0-9]{{1,2}}[ T][0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}(\.[0-9]+)?')
),
user_visit_action AS (
  SELECT * EXCLUDE moment REPLACE (strftime(moment, '%Y-%m-%d') AS date, strftime(moment, '%Y-%m-%d %H:%M:%S') AS action_time)
  FROM readable WHERE moment IS NOT NULL
),
{_TYPED}
SELECT DISTINCT * FROM typed_all
"""

_HASHES = " UNION ALL ".join(
    f"SELECT key, field, CAST(value AS VARCHAR) AS value FROM ({records})"
    for records in (USER_AD_COUNTER_RECORDS, CITY_AD_COUNTER_RECORDS, TOP3_HASH_RECORDS)
)
SERVING_STORE = f"SELECT 'blacklist' AS key, userid AS field, NULL AS value FROM ({GATE_CLICK_BANS}) UNION ALL {_HASHES}"
