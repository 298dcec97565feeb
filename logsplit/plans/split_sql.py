"""Reference SQL (DuckDB dialect) for the decode, split and report jobs.

The SQL re-states the splitter's rules with DuckDB's own JSON functions, so it
shares no decoding code with the Spark jobs. ``RECORDS`` is a common table
expression with one row per ``app_log`` message: presence and shape of each
section, the validation reason, and the decoded sections as JSON; each
constant below selects one job's result from it.
"""


def _text(doc: str, key: str) -> str:
    # A JSON string as its text, anything else as its JSON text, null as null.
    return (
        f"CASE json_type({doc}, '$.{key}') WHEN 'VARCHAR' THEN json_extract_string({doc}, '$.{key}') "
        f"WHEN 'NULL' THEN NULL ELSE CAST(json_extract({doc}, '$.{key}') AS VARCHAR) END"
    )


def _as(kind: str, doc: str, key: str, text: str) -> str:
    # The section as JSON when it is (or is a string holding) a JSON object or array.
    return (
        f"CASE WHEN json_type({doc}, '$.{key}') = '{kind}' THEN json_extract({doc}, '$.{key}') "
        f"WHEN json_type({doc}, '$.{key}') = 'VARCHAR' AND json_valid({text}) "
        f"AND json_type(CAST({text} AS JSON)) = '{kind}' THEN CAST({text} AS JSON) END"
    )


def _long(text: str) -> str:
    return (
        f"CASE WHEN {text} IS NULL OR {text} = '' THEN 0 "
        f"ELSE TRY_CAST(trunc(TRY_CAST({text} AS DOUBLE)) AS BIGINT) END"
    )


def _bad_number(text: str) -> str:
    return f"({text} IS NOT NULL AND {text} <> '' AND TRY_CAST(trunc(TRY_CAST({text} AS DOUBLE)) AS BIGINT) IS NULL)"


def _element(e: str) -> str:
    # An array element as a JSON object, also when it is a string holding one.
    s = f"json_extract_string({e}, '$')"
    return (
        f"CASE json_type({e}) WHEN 'OBJECT' THEN {e} WHEN 'VARCHAR' THEN "
        f"(CASE WHEN json_valid({s}) AND json_type(CAST({s} AS JSON)) = 'OBJECT' THEN CAST({s} AS JSON) END) END"
    )


_SECTIONS = ["err", "common", "page", "start", "displays", "actions", "ts"]

RECORDS = f"""
WITH m AS (
  SELECT topic, "partition", "offset", key, value, "timestamp",
         CASE WHEN value IS NOT NULL AND json_valid(value) THEN json_type(CAST(value AS JSON)) = 'OBJECT'
              ELSE false END AS is_obj
  FROM raw_log WHERE topic = 'app_log'),
d AS (
  SELECT *, CASE WHEN is_obj THEN CAST(value AS JSON) END AS doc FROM m),
t AS (
  SELECT *, {", ".join(f"{_text('doc', k)} AS {k}_txt" for k in _SECTIONS)} FROM d),
s AS (
  SELECT *,
    {", ".join(f"({k}_txt IS NOT NULL AND {k}_txt <> '') AS {k}_present" for k in _SECTIONS)},
    {", ".join(f"{_as('OBJECT', 'doc', k, f'{k}_txt')} AS {k}_obj" for k in ["err", "common", "page", "start"])},
    {", ".join(f"{_as('ARRAY', 'doc', k, f'{k}_txt')} AS {k}_arr" for k in ["displays", "actions"])}
  FROM t),
e AS (
  SELECT *,
    list_transform(json_extract(displays_arr, '$[*]'), lambda x: {_element('x')}) AS display_elems,
    list_transform(json_extract(actions_arr, '$[*]'), lambda x: {_element('x')}) AS action_elems
  FROM s),
r AS (
  SELECT *,
    CASE
      WHEN NOT is_obj THEN 'malformed_json'
      WHEN err_present THEN CASE WHEN err_obj IS NULL THEN 'bad_section' END
      WHEN NOT common_present THEN 'missing_common'
      WHEN (common_present AND common_obj IS NULL)
        OR (page_present AND page_obj IS NULL)
        OR (start_present AND start_obj IS NULL)
        OR (page_present AND displays_present AND (displays_arr IS NULL
            OR len(list_filter(display_elems, lambda x: x IS NULL)) > 0))
        OR (page_present AND actions_present AND (actions_arr IS NULL
            OR len(list_filter(action_elems, lambda x: x IS NULL)) > 0))
        THEN 'bad_section'
      WHEN {_bad_number('ts_txt')}
        OR (page_present AND {_bad_number(_text('page_obj', 'during_time'))})
        OR (page_present AND len(list_filter(action_elems, lambda x: {_bad_number(_text('x', 'ts'))})) > 0)
        OR (start_present AND ({_bad_number(_text('start_obj', 'loading_time'))}
            OR {_bad_number(_text('start_obj', 'open_ad_ms'))}
            OR {_bad_number(_text('start_obj', 'open_ad_skip_ms'))}))
        THEN 'bad_number'
    END AS reason
  FROM e),
p AS (
  SELECT *,
    {_text('common_obj', 'mid')} AS mid, {_text('common_obj', 'uid')} AS user_id,
    {_text('common_obj', 'ar')} AS province_id, {_text('common_obj', 'ch')} AS channel,
    {_text('common_obj', 'is_new')} AS is_new, {_text('common_obj', 'md')} AS model,
    {_text('common_obj', 'os')} AS operate_system, {_text('common_obj', 'vc')} AS version_code,
    {_text('common_obj', 'ba')} AS brand, {_long('ts_txt')} AS ts,
    {_text('page_obj', 'page_id')} AS page_id, {_text('page_obj', 'last_page_id')} AS last_page_id,
    {_text('page_obj', 'item')} AS page_item, {_text('page_obj', 'item_type')} AS page_item_type,
    {_text('page_obj', 'source_type')} AS sourceType, {_long(_text('page_obj', 'during_time'))} AS during_time,
    {_text('start_obj', 'entry')} AS entry, {_text('start_obj', 'open_ad_id')} AS open_ad_id,
    {_long(_text('start_obj', 'loading_time'))} AS loading_time_ms,
    {_long(_text('start_obj', 'open_ad_ms'))} AS open_ad_ms,
    {_long(_text('start_obj', 'open_ad_skip_ms'))} AS open_ad_skip_ms
  FROM r),
product AS (SELECT * FROM p WHERE reason IS NULL AND NOT err_present)
"""

_CONTEXT = "mid, user_id, province_id, channel, is_new, model, operate_system, version_code"
_PAGE_CTX = "brand, page_id, last_page_id, page_item, page_item_type, during_time, sourceType"

VALIDATION_REASONS_SQL = RECORDS + 'SELECT "partition", "offset", reason FROM p'

SECTION_FLAGS_SQL = RECORDS + """
SELECT "partition", "offset", err_present AS has_err, common_present AS has_common,
       page_present AS has_page, start_present AS has_start,
       CAST(json_array_length(displays_arr) AS INTEGER) AS n_displays,
       CAST(json_array_length(actions_arr) AS INTEGER) AS n_actions
FROM p WHERE is_obj
"""

COERCED_FIELDS_SQL = RECORDS + """
SELECT "partition", "offset", user_id, is_new, ts, CASE WHEN page_present THEN during_time END AS during_time
FROM product
"""

REJECTED_MESSAGES_SQL = RECORDS + """
SELECT topic, "partition", "offset", key, value, reason FROM p WHERE reason IS NOT NULL
"""

ERROR_OBJECTS_SQL = RECORDS + """
SELECT CAST(err_obj AS VARCHAR) AS err FROM p WHERE reason IS NULL AND err_present
"""

COMMON_CONTEXT_SQL = RECORDS + f"SELECT {_CONTEXT}, brand, ts FROM product"

PAGE_VIEWS_SQL = RECORDS + f"""
SELECT {_CONTEXT}, page_id, last_page_id, brand, page_item, page_item_type, sourceType, during_time, ts
FROM product WHERE page_present
"""

_DISPLAYS = RECORDS + f""",
disp AS (SELECT *, unnest(display_elems) AS el FROM product WHERE page_present AND display_elems IS NOT NULL)
SELECT {_CONTEXT}, {_PAGE_CTX},
  {_text('el', 'display_type')} AS display_type, {_text('el', 'item')} AS display_item,
  {_text('el', 'item_type')} AS display_item_type, {_text('el', 'order')} AS display_order,
  {_text('el', 'pos_id')} AS display_pos_id, ts
FROM disp
"""
IMPRESSIONS_SQL = _DISPLAYS

_ACTIONS = RECORDS + f""",
act AS (SELECT *, unnest(action_elems) AS el FROM product WHERE page_present AND action_elems IS NOT NULL)
SELECT {_CONTEXT}, {_PAGE_CTX},
  {_text('el', 'action_id')} AS action_id, {_text('el', 'item')} AS action_item,
  {_text('el', 'item_type')} AS action_item_type, {_long(_text('el', 'ts'))} AS action_ts, ts
FROM act
"""
USER_ACTIONS_SQL = _ACTIONS

APP_STARTS_SQL = RECORDS + f"""
SELECT {_CONTEXT}, brand, entry, open_ad_id, loading_time_ms, open_ad_ms, open_ad_skip_ms, ts
FROM product WHERE start_present
"""

FANOUT_SQL = RECORDS + """
SELECT "partition", "offset",
  CASE WHEN NOT err_present AND page_present THEN 1 ELSE 0 END AS page,
  CAST(CASE WHEN NOT err_present AND page_present THEN coalesce(json_array_length(displays_arr), 0) ELSE 0 END
       AS INTEGER) AS display,
  CAST(CASE WHEN NOT err_present AND page_present THEN coalesce(json_array_length(actions_arr), 0) ELSE 0 END
       AS INTEGER) AS action,
  CASE WHEN NOT err_present AND start_present THEN 1 ELSE 0 END AS start,
  CASE WHEN err_present THEN 1 ELSE 0 END AS error
FROM p WHERE reason IS NULL
"""

SILENT_RECORDS_SQL = RECORDS + """
SELECT "partition", "offset", mid, ts FROM product WHERE NOT page_present AND NOT start_present
"""


def _over(rows_sql: str, select: str) -> str:
    """Wrap a row-producing statement as a named CTE and aggregate over it."""
    head, _, tail = rows_sql.rpartition("SELECT ")
    return f"{head}, rows_ AS (SELECT {tail}) {select}"


REJECT_SUMMARY_SQL = RECORDS + """
SELECT "partition", reason, count(*) AS rejected, count(DISTINCT "offset") AS distinct_offsets,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM p WHERE reason IS NOT NULL GROUP BY "partition", reason
"""

SECTION_MIX_SQL = RECORDS + """
SELECT err_present AS has_err, common_present AS has_common, page_present AS has_page,
       start_present AS has_start, displays_arr IS NOT NULL AS has_displays,
       actions_arr IS NOT NULL AS has_actions, count(*) AS messages
FROM p WHERE is_obj GROUP BY ALL
"""

RECONCILE_SQL = RECORDS + """
SELECT "partition", count(*) AS messages,
  CAST(sum(CASE WHEN reason IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS rejected,
  CAST(sum(CASE WHEN reason IS NULL AND err_present THEN 1 ELSE 0 END) AS BIGINT) AS errors,
  CAST(sum(CASE WHEN reason IS NULL AND NOT err_present AND NOT page_present AND NOT start_present
                THEN 1 ELSE 0 END) AS BIGINT) AS silent,
  CAST(sum(CASE WHEN reason IS NULL AND NOT err_present AND (page_present OR start_present)
                THEN 1 ELSE 0 END) AS BIGINT) AS productive,
  CAST(sum(CASE WHEN reason IS NULL AND NOT err_present AND page_present THEN 1 ELSE 0 END) AS BIGINT) AS pages,
  CAST(sum(CASE WHEN reason IS NULL AND NOT err_present AND page_present
                THEN coalesce(json_array_length(displays_arr), 0) ELSE 0 END) AS BIGINT) AS displays,
  CAST(sum(CASE WHEN reason IS NULL AND NOT err_present AND page_present
                THEN coalesce(json_array_length(actions_arr), 0) ELSE 0 END) AS BIGINT) AS actions,
  CAST(sum(CASE WHEN reason IS NULL AND NOT err_present AND start_present THEN 1 ELSE 0 END) AS BIGINT) AS starts
FROM p GROUP BY "partition"
"""

LATENESS_SQL = RECORDS + """,
lat AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS arrival_date, epoch_ms("timestamp") - ts AS delay FROM product)
SELECT arrival_date,
  CASE WHEN delay < 0 THEN 'ahead' WHEN delay < 60000 THEN 'on_time' WHEN delay < 3600000 THEN 'minutes'
       WHEN delay < 86400000 THEN 'hours' ELSE 'days' END AS band,
  count(*) AS records, max(delay) AS max_delay_ms
FROM lat GROUP BY ALL
"""

ERROR_CODES_SQL = RECORDS + f"""
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS arrival_date, {_text('err_obj', 'error_code')} AS error_code,
       count(*) AS errors, count({_text('err_obj', 'msg')}) AS with_message
FROM p WHERE reason IS NULL AND err_present GROUP BY ALL
"""

CRASH_GROUPS_SQL = RECORDS + r"""
, crash AS (
  SELECT "timestamp", mid, version_code,
         CASE WHEN json_type(err_obj, '$.msg') = 'VARCHAR' THEN json_extract_string(err_obj, '$.msg') END AS msg
  FROM p WHERE reason IS NULL AND err_present)
SELECT split_part(split_part(msg, chr(10), 1), ':', 1) AS exception,
       CASE WHEN regexp_matches(msg, '(^|\n)[ \t]*at ') THEN regexp_extract(msg, '(^|\n)[ \t]*at ([^(\n]*)', 2) END AS frame,
       count(*) AS crashes, count(DISTINCT mid) AS devices, count(DISTINCT version_code) AS versions,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM crash GROUP BY ALL
"""

BOUGHT_TOGETHER_SQL = RECORDS + f""",
basket AS (
  SELECT row_number() OVER () AS id, list_distinct(list_filter(string_split(page_item, ','), lambda x: x <> '')) AS items
  FROM (SELECT DISTINCT {_CONTEXT}, {_PAGE_CTX}, ts FROM product
        WHERE page_present AND page_item_type = 'sku_ids' AND page_item IS NOT NULL)),
item AS (SELECT id, unnest(items) AS item FROM basket),
held AS (SELECT item, count(*) AS n FROM item GROUP BY item)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS baskets,
       count(*) * (SELECT count(DISTINCT id) FROM item) / (any_value(ha.n) * any_value(hb.n)) AS lift
FROM item a JOIN item b ON a.id = b.id AND a.item < b.item
JOIN held ha ON ha.item = a.item JOIN held hb ON hb.item = b.item
GROUP BY a.item, b.item
"""

IMPRESSIONS_PER_ITEM_SQL = _over(
    _DISPLAYS,
    "SELECT display_item_type, display_item, count(*) AS impressions, count(DISTINCT mid) AS devices, "
    "count(DISTINCT page_id) AS pages "
    "FROM rows_ GROUP BY ALL",
)

ACTIONS_PER_ITEM_SQL = _over(
    _ACTIONS,
    "SELECT action_id, action_item_type, action_item, count(*) AS actions, count(DISTINCT mid) AS devices, "
    "min(action_ts) AS first_action_ts, max(action_ts) AS last_action_ts FROM rows_ GROUP BY ALL",
)

PAGE_TRANSITIONS_SQL = RECORDS + """
SELECT last_page_id, page_id, count(*) AS views, count(DISTINCT mid) AS devices,
       CAST(sum(during_time) AS BIGINT) AS total_during_time
FROM product WHERE page_present GROUP BY ALL
"""

DWELL_BY_PAGE_SQL = RECORDS + """
SELECT page_id, count(*) AS views, CAST(sum(during_time) AS BIGINT) AS total_during_time,
       sum(during_time) / count(*) AS avg_during_time, max(during_time) AS max_during_time
FROM product WHERE page_present GROUP BY ALL
"""

DAILY_ACTIVE_DEVICES_SQL = RECORDS + """
SELECT CAST(make_timestamp(CAST(floor(ts / 86400000) * 86400000000 AS BIGINT)) AS DATE) AS event_date,
       count(DISTINCT mid) AS devices, count(DISTINCT user_id) AS users,
       count(DISTINCT CASE WHEN is_new = '1' THEN mid END) AS new_devices
FROM product GROUP BY ALL
"""

START_LOAD_TIME_SQL = RECORDS + """
SELECT version_code, operate_system, count(*) AS starts, avg(loading_time_ms) AS avg_loading_time_ms,
       max(loading_time_ms) AS max_loading_time_ms
FROM product WHERE start_present GROUP BY ALL
"""

ERROR_RATE_BY_VERSION_SQL = RECORDS + f"""
SELECT {_text('common_obj', 'vc')} AS version_code, count(*) AS records,
       CAST(sum(CASE WHEN err_present THEN 1 ELSE 0 END) AS BIGINT) AS error_records,
       sum(CASE WHEN err_present THEN 1 ELSE 0 END) / count(*) AS error_rate
FROM p WHERE reason IS NULL GROUP BY ALL
"""

OPEN_AD_SKIP_SQL = RECORDS + """
SELECT open_ad_id, count(*) AS starts, CAST(sum(CASE WHEN open_ad_skip_ms > 0 THEN 1 ELSE 0 END) AS BIGINT) AS skipped,
       sum(CASE WHEN open_ad_skip_ms > 0 THEN 1 ELSE 0 END) / count(*) AS skip_rate,
       avg(open_ad_ms) AS avg_open_ad_ms
FROM product WHERE start_present GROUP BY ALL
"""

DEVICE_PROFILE_SQL = RECORDS + """
SELECT mid, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS records,
  arg_max_null(user_id, (ts, "offset", "partition")) AS user_id,
  arg_max_null(brand, (ts, "offset", "partition")) AS brand,
  arg_max_null(model, (ts, "offset", "partition")) AS model,
  arg_max_null(operate_system, (ts, "offset", "partition")) AS operate_system,
  arg_max_null(version_code, (ts, "offset", "partition")) AS version_code,
  arg_max_null(channel, (ts, "offset", "partition")) AS channel,
  arg_max_null(province_id, (ts, "offset", "partition")) AS province_id
FROM product WHERE mid IS NOT NULL GROUP BY mid
"""

UNKNOWN_KEYS_SQL = RECORDS + """,
k AS (
  SELECT 'top' AS place, unnest(list_distinct(json_keys(doc))) AS key_name FROM p WHERE is_obj
  UNION ALL SELECT 'common', unnest(list_distinct(json_keys(json_extract(doc, '$.common'))))
    FROM p WHERE is_obj AND json_type(doc, '$.common') = 'OBJECT'
  UNION ALL SELECT 'page', unnest(list_distinct(json_keys(json_extract(doc, '$.page'))))
    FROM p WHERE is_obj AND json_type(doc, '$.page') = 'OBJECT'
  UNION ALL SELECT 'start', unnest(list_distinct(json_keys(json_extract(doc, '$.start'))))
    FROM p WHERE is_obj AND json_type(doc, '$.start') = 'OBJECT')
SELECT place, key_name, count(*) AS messages FROM k
WHERE NOT (
  (place = 'top' AND key_name IN ('err', 'common', 'page', 'displays', 'actions', 'start', 'ts'))
  OR (place = 'common' AND key_name IN ('ar', 'uid', 'ch', 'os', 'is_new', 'md', 'mid', 'vc', 'ba'))
  OR (place = 'page' AND key_name IN ('page_id', 'item', 'item_type', 'during_time', 'last_page_id', 'source_type'))
  OR (place = 'start' AND key_name IN ('entry', 'loading_time', 'open_ad_id', 'open_ad_ms', 'open_ad_skip_ms')))
GROUP BY place, key_name
"""
