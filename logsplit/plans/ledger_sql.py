"""Reference SQL (DuckDB dialect) for the ledger and position jobs.

Each constant states, over views named like the tables (``raw_log``,
``offset_ledger``, ``channels``), what the job of the same purpose returns
for its default parameters: topic ``app_log``, group ``log_splitter``. Tests
compare the Spark jobs with them.
"""

READ_TOPIC_SQL = """
SELECT topic, "partition", "offset", key, value FROM raw_log WHERE topic = 'app_log'
"""

STORED_POSITIONS_SQL = """
SELECT topic, group_id, "partition", arg_max(until_offset, commit_seq) AS until_offset
FROM offset_ledger
WHERE topic = 'app_log' AND group_id = 'log_splitter'
GROUP BY topic, group_id, "partition"
"""

READ_FROM_STORED_POSITIONS_SQL = """
WITH pos AS (
  SELECT "partition", arg_max(until_offset, commit_seq) AS start_offset
  FROM offset_ledger WHERE topic = 'app_log' AND group_id = 'log_splitter'
  GROUP BY "partition")
SELECT r.topic, r."partition", r."offset", r.key, r.value
FROM raw_log r LEFT JOIN pos ON r."partition" = pos."partition"
WHERE r.topic = 'app_log' AND (pos.start_offset IS NULL OR r."offset" >= pos.start_offset)
"""

STARTING_OFFSETS_SQL = """
WITH parts AS (
  SELECT topic, CAST(unnest(range(partition_count)) AS INTEGER) AS "partition"
  FROM channels WHERE topic = 'app_log'),
pos AS (
  SELECT "partition", arg_max(until_offset, commit_seq) AS p
  FROM offset_ledger WHERE topic = 'app_log' AND group_id = 'log_splitter'
  GROUP BY "partition")
SELECT topic, "partition", coalesce(p, -2) AS start_offset
FROM parts LEFT JOIN pos USING ("partition")
"""

BATCH_OFFSET_RANGES_SQL = """
SELECT topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset
FROM raw_log WHERE topic = 'app_log'
GROUP BY topic, "partition"
"""

COMPACTED_LEDGER_SQL = """
SELECT DISTINCT l.topic, l.group_id, l."partition", l.until_offset, l.commit_seq, l.committed_at
FROM offset_ledger l
JOIN (SELECT topic, group_id, "partition", max(commit_seq) AS m
      FROM offset_ledger GROUP BY topic, group_id, "partition") x
  ON l.topic = x.topic AND l.group_id = x.group_id AND l."partition" = x."partition"
WHERE l.commit_seq = x.m
"""

LEDGER_REWINDS_SQL = """
WITH s AS (
  SELECT DISTINCT topic, group_id, "partition", until_offset, commit_seq, committed_at
  FROM offset_ledger),
w AS (
  SELECT *, lag(until_offset) OVER (
    PARTITION BY topic, group_id, "partition" ORDER BY commit_seq) AS previous_offset
  FROM s)
SELECT topic, group_id, "partition", commit_seq, committed_at, previous_offset,
       until_offset AS new_offset, previous_offset - until_offset AS rewound_by
FROM w WHERE until_offset < previous_offset
"""

POSITIONS_AS_OF_SQL = """
SELECT "partition", arg_max(until_offset, commit_seq) AS until_offset, max(commit_seq) AS commit_seq
FROM offset_ledger
WHERE topic = 'app_log' AND group_id = 'log_splitter'
  AND committed_at <= TIMESTAMPTZ '2026-03-05 00:00:00+00'
GROUP BY "partition"
"""

CONSUMER_LAG_SQL = """
WITH pairs AS (SELECT DISTINCT topic, group_id FROM offset_ledger),
parts AS (SELECT topic, CAST(unnest(range(partition_count)) AS INTEGER) AS "partition" FROM channels),
pos AS (SELECT topic, group_id, "partition", arg_max(until_offset, commit_seq) AS position
        FROM offset_ledger GROUP BY topic, group_id, "partition"),
b AS (SELECT topic, "partition", min("offset") AS first_offset, max("offset") + 1 AS end_offset
      FROM raw_log GROUP BY topic, "partition"),
d AS (SELECT DISTINCT topic, "partition", "offset" FROM raw_log),
g AS (SELECT pairs.topic, pairs.group_id, parts."partition" FROM pairs JOIN parts ON pairs.topic = parts.topic)
SELECT g.topic, g.group_id, g."partition", b.end_offset, pos.position,
  CASE WHEN b.end_offset IS NULL THEN 0
       WHEN pos.position IS NULL THEN b.end_offset - b.first_offset
       ELSE b.end_offset - pos.position END AS lag_offsets,
  (SELECT count(*) FROM d WHERE d.topic = g.topic AND d."partition" = g."partition"
     AND (pos.position IS NULL OR d."offset" >= pos.position)) AS backlog_rows
FROM g
LEFT JOIN pos ON pos.topic = g.topic AND pos.group_id = g.group_id AND pos."partition" = g."partition"
LEFT JOIN b ON b.topic = g.topic AND b."partition" = g."partition"
"""

COMMIT_COVERAGE_SQL = """
WITH s AS (
  SELECT DISTINCT "partition", commit_seq, until_offset
  FROM offset_ledger WHERE topic = 'app_log' AND group_id = 'log_splitter'),
b AS (SELECT "partition", min("offset") AS first_offset FROM raw_log WHERE topic = 'app_log' GROUP BY "partition"),
r AS (
  SELECT s."partition", s.commit_seq,
         coalesce(lag(s.until_offset) OVER (PARTITION BY s."partition" ORDER BY s.commit_seq), b.first_offset)
           AS from_offset,
         s.until_offset
  FROM s LEFT JOIN b ON s."partition" = b."partition"),
d AS (SELECT DISTINCT "partition", "offset" FROM raw_log WHERE topic = 'app_log')
SELECT "partition", commit_seq, from_offset, until_offset,
  (SELECT count(*) FROM d WHERE d."partition" = r."partition"
     AND d."offset" >= r.from_offset AND d."offset" < r.until_offset) AS messages
FROM r
"""

LEDGER_OUT_OF_RANGE_SQL = """
WITH pos AS (SELECT topic, group_id, "partition", arg_max(until_offset, commit_seq) AS until_offset
             FROM offset_ledger GROUP BY topic, group_id, "partition"),
b AS (SELECT topic, "partition", min("offset") AS first_offset, max("offset") + 1 AS end_offset
      FROM raw_log GROUP BY topic, "partition")
SELECT pos.topic, pos.group_id, pos."partition", pos.until_offset, b.first_offset, b.end_offset,
  CASE WHEN b.end_offset IS NULL THEN 'no_data'
       WHEN pos.until_offset > b.end_offset THEN 'ahead'
       WHEN pos.until_offset < b.first_offset THEN 'before_first'
       ELSE 'ok' END AS status
FROM pos LEFT JOIN b ON pos.topic = b.topic AND pos."partition" = b."partition"
"""

DEDUPED_POSITIONS_SQL = """
SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp" FROM raw_log
"""

RESENT_PAYLOADS_SQL = """
SELECT topic, value, count(DISTINCT ("partition", "offset")) AS copies,
       CAST(count(DISTINCT "partition") AS INTEGER) AS partitions,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM raw_log WHERE value IS NOT NULL
GROUP BY topic, value
HAVING count(DISTINCT ("partition", "offset")) > 1
"""

OFFSET_GAPS_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset" FROM raw_log),
n AS (SELECT topic, "partition", "offset",
             lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM d)
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM n WHERE nxt - "offset" > 1
"""

TOP_KEYS_SQL = """
WITH c AS (SELECT key, count(*) AS messages FROM raw_log WHERE key IS NOT NULL GROUP BY key)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, key ASC) AS INTEGER) AS rank, key, messages,
       messages / (SELECT count(*) FROM raw_log) AS share
FROM c ORDER BY messages DESC, key ASC LIMIT 10
"""

PARTITION_SKEW_SQL = """
WITH parts AS (SELECT topic, partition_count, CAST(unnest(range(partition_count)) AS INTEGER) AS "partition"
               FROM channels WHERE route = 'input'),
c AS (SELECT topic, "partition", count(*) AS n FROM raw_log GROUP BY topic, "partition"),
j AS (SELECT parts.topic, parts."partition", parts.partition_count, coalesce(c.n, 0) AS messages
      FROM parts LEFT JOIN c ON parts.topic = c.topic AND parts."partition" = c."partition"),
t AS (SELECT *, sum(messages) OVER (PARTITION BY topic) AS total FROM j)
SELECT topic, "partition", messages,
  CASE WHEN total > 0 THEN messages / total ELSE 0.0 END AS share,
  CASE WHEN total > 0 THEN messages / (total / partition_count) ELSE 0.0 END AS ratio_to_mean
FROM t
"""
