"""Expected results of some jobs, stated as SQL (DuckDB dialect).

Each constant is one query over the tables registered as views under their
own names; tests run it on small tables and compare it with the Spark job.
They are written from the jobs' specifications, independently of the
DataFrame plans, and favour clarity over speed.
"""

from __future__ import annotations


def _key(col: str) -> str:
    """SQL for the numeric-order sort key of a decimal string column."""
    digits = f"coalesce(nullif(ltrim({col}, '0'), ''), '0')"
    return f"(lpad(length({digits})::VARCHAR, 3, '0') || {digits})"


def _shard_index(col: str) -> str:
    return f"TRY_CAST(nullif(regexp_extract({col}, '^[^-]*-([0-9]+)', 1), '') AS INTEGER)"


REC = "app_name, stream_name, shard_id, sequence_number"

# Per record: distinct receipts from the first emit on, retries before each
# receipt, and the resolving receipt.
RECEIPT_TRACE_CTE = f"""
lim AS (
  SELECT app_name, min(retry_limit) AS l FROM consumer_apps WHERE retry_limit >= 0 GROUP BY app_name
),
rc AS (
  SELECT {REC}, kind, receipt_no, min(logged_at) AS logged_at, count(*) AS copies
  FROM delivery_receipts GROUP BY ALL
),
fe AS (
  SELECT rc.*, coalesce(lim.l, 3) AS l,
         min(CASE WHEN kind = 'emit' THEN receipt_no END)
           OVER (PARTITION BY {REC}) AS first_emit_no
  FROM rc LEFT JOIN lim USING (app_name)
),
rb AS (
  SELECT fe.*,
         coalesce(sum(CASE WHEN kind = 'retry' AND receipt_no >= first_emit_no THEN 1 ELSE 0 END)
           OVER (PARTITION BY {REC} ORDER BY receipt_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS retries_before
  FROM fe
),
trace AS (
  SELECT rb.*,
         min(CASE WHEN receipt_no >= first_emit_no
                   AND (kind = 'ack' OR (kind = 'fail' AND retries_before >= l))
                  THEN receipt_no END) OVER (PARTITION BY {REC}) AS resolved_no
  FROM rb
)"""

STATUS_CTE = f"""{RECEIPT_TRACE_CTE},
status AS (
  SELECT {REC},
         CASE max(CASE WHEN receipt_no = resolved_no THEN kind END)
              WHEN 'ack' THEN 'acked'
              WHEN 'fail' THEN 'skipped'
              ELSE CASE WHEN max_by(kind, CASE WHEN kind IN ('fail', 'retry') THEN receipt_no END) = 'fail'
                        THEN 'retry_due' ELSE 'in_flight' END
         END AS status,
         CAST(coalesce(max(CASE WHEN receipt_no = resolved_no THEN retries_before END),
                       sum(CASE WHEN kind = 'retry' THEN 1 ELSE 0 END)) AS INTEGER) AS retries,
         min(first_emit_no) AS first_emit_no,
         min(resolved_no) AS resolved_no
  FROM trace WHERE receipt_no >= first_emit_no
  GROUP BY app_name, stream_name, shard_id, sequence_number
)"""

SAFE_CHECKPOINT_CTE = f"""{STATUS_CTE},
sk AS (
  SELECT {REC}, status IN ('acked', 'skipped') AS ok, {_key('sequence_number')} AS k FROM status
),
gaps AS (
  SELECT app_name, stream_name, shard_id,
         min(CASE WHEN NOT ok THEN k END) AS gk,
         arg_min(sequence_number, k) FILTER (WHERE NOT ok) AS gap,
         count(*) FILTER (WHERE ok) AS resolved,
         count(*) FILTER (WHERE NOT ok) AS unresolved
  FROM sk GROUP BY 1, 2, 3
),
safe AS (
  SELECT g.app_name, g.stream_name, g.shard_id,
         (SELECT arg_max(s.sequence_number, s.k) FROM sk s
           WHERE s.app_name = g.app_name AND s.stream_name = g.stream_name
             AND s.shard_id = g.shard_id AND s.ok AND (g.gk IS NULL OR s.k < g.gk)) AS checkpoint,
         g.gap, g.resolved::BIGINT AS resolved, g.unresolved::BIGINT AS unresolved
  FROM gaps g
)"""

DELIVERY_STATUS_SQL = f"""
WITH {STATUS_CTE}
SELECT {REC}, status, retries, first_emit_no, resolved_no FROM status
"""

SAFE_CHECKPOINT_SQL = f"""
WITH {SAFE_CHECKPOINT_CTE}
SELECT * FROM safe
"""

RESTART_REPLAY_ESTIMATE_SQL = f"""
WITH {SAFE_CHECKPOINT_CTE},
rec AS (SELECT DISTINCT stream_name, shard_id, sequence_number FROM shard_records),
base AS (
  SELECT d.app_name, d.stream_name, d.shard_id, s.checkpoint
  FROM (SELECT DISTINCT app_name, stream_name, shard_id FROM delivery_receipts) d
  LEFT JOIN safe s USING (app_name, stream_name, shard_id)
)
SELECT c.app_name, c.stream_name, c.shard_id, c.checkpoint,
       count(rec.sequence_number)::BIGINT AS records,
       count(rec.sequence_number) FILTER (
         WHERE c.checkpoint IS NULL OR {_key('rec.sequence_number')} > {_key('c.checkpoint')}
       )::BIGINT AS records_after,
       count(rec.sequence_number) FILTER (
         WHERE (c.checkpoint IS NULL OR {_key('rec.sequence_number')} > {_key('c.checkpoint')})
           AND st.status IN ('acked', 'skipped')
       )::BIGINT AS resolved_after
FROM base c
LEFT JOIN rec ON rec.stream_name = c.stream_name AND rec.shard_id = c.shard_id
LEFT JOIN status st ON st.app_name = c.app_name AND st.stream_name = rec.stream_name
                   AND st.shard_id = rec.shard_id AND st.sequence_number = rec.sequence_number
GROUP BY 1, 2, 3, 4
"""

RETRY_BACKLOG_SQL = f"""
WITH {STATUS_CTE},
f AS (
  SELECT d.app_name, d.stream_name, d.shard_id, d.sequence_number, max(r.receipt_no) AS fail_no
  FROM status d JOIN delivery_receipts r USING (app_name, stream_name, shard_id, sequence_number)
  WHERE d.status = 'retry_due' AND r.kind = 'fail'
  GROUP BY 1, 2, 3, 4
),
p AS (SELECT DISTINCT stream_name, shard_id, sequence_number, partition_key, data FROM shard_records)
SELECT f.app_name, f.stream_name, f.shard_id, f.sequence_number, f.fail_no,
       row_number() OVER (PARTITION BY f.app_name, f.stream_name, f.shard_id
                          ORDER BY f.fail_no, f.sequence_number)::BIGINT AS position,
       p.partition_key, p.data
FROM f LEFT JOIN p ON p.stream_name = f.stream_name AND p.shard_id = f.shard_id
                  AND p.sequence_number = f.sequence_number
"""

DUPLICATE_DELIVERIES_SQL = f"""
WITH {STATUS_CTE},
e AS (
  SELECT {REC}, count(DISTINCT receipt_no)::BIGINT AS emits,
         min(receipt_no) AS first_emit_no, max(receipt_no) AS last_emit_no
  FROM delivery_receipts WHERE kind = 'emit' GROUP BY 1, 2, 3, 4
  HAVING count(DISTINCT receipt_no) >= 2
)
SELECT e.*, st.status FROM e LEFT JOIN status st USING (app_name, stream_name, shard_id, sequence_number)
"""

IGNORED_RECEIPTS_SQL = f"""
WITH {RECEIPT_TRACE_CTE},
why AS (
  SELECT *,
         CASE WHEN first_emit_no IS NULL THEN 'never_emitted'
              WHEN receipt_no < first_emit_no THEN 'before_emit'
              WHEN resolved_no IS NOT NULL AND receipt_no > resolved_no THEN 'after_resolution'
              WHEN kind = 'emit' AND receipt_no > first_emit_no THEN 'extra_emit'
         END AS reason
  FROM trace
)
SELECT app_name, stream_name, shard_id, receipt_no, sequence_number, kind, reason, copies::BIGINT AS copies
FROM why WHERE reason IS NOT NULL
"""

RETRY_HISTOGRAM_SQL = f"""
WITH {STATUS_CTE}
SELECT app_name, stream_name, status, retries, count(*)::BIGINT AS records,
       (count(*) / sum(count(*)) OVER (PARTITION BY app_name, stream_name))::DOUBLE AS share
FROM status GROUP BY 1, 2, 3, 4
"""

ORDER_VIOLATIONS_SQL = f"""
WITH f AS (
  SELECT {REC}, min(receipt_no) AS receipt_no FROM delivery_receipts WHERE kind = 'emit'
  GROUP BY 1, 2, 3, 4
),
w AS (
  SELECT *, {_key('sequence_number')} AS k,
         max({{'k': {_key('sequence_number')}, 's': sequence_number}})
           OVER (PARTITION BY app_name, stream_name, shard_id ORDER BY receipt_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM f
)
SELECT {REC}, receipt_no, prev.s AS previous_max FROM w WHERE k < prev.k
"""

LOG_ORDER_SQL = f"""
WITH r AS (SELECT DISTINCT stream_name, shard_id, sequence_number FROM shard_records)
SELECT stream_name, shard_id, sequence_number, {_shard_index('shard_id')} AS shard_index,
       row_number() OVER (PARTITION BY stream_name, shard_id ORDER BY {_key('sequence_number')})::BIGINT AS rank
FROM r
"""

SHARD_LIMIT_SQL = f"""
WITH r AS (SELECT DISTINCT stream_name, shard_id, sequence_number, partition_key, data FROM shard_records),
k AS (
  SELECT *, row_number() OVER (PARTITION BY stream_name, shard_id
                               ORDER BY {_key('sequence_number')})::BIGINT AS rank
  FROM r
)
SELECT * FROM k WHERE rank <= 10000
"""

FAIR_TAKE_SQL = f"""
WITH r AS (
  SELECT DISTINCT shard_id, sequence_number, partition_key, data FROM shard_records
  WHERE stream_name = 'telemetry-ingest'
),
k AS (
  SELECT *, row_number() OVER (PARTITION BY shard_id ORDER BY {_key('sequence_number')}) AS rk,
         {_shard_index('shard_id')} AS si
  FROM r
),
t AS (SELECT *, row_number() OVER (ORDER BY rk, si, shard_id)::BIGINT AS turn FROM k)
SELECT turn, shard_id, sequence_number, partition_key, data FROM t WHERE turn <= 5000
"""

SCHEME_FLAT_SQL = """
SELECT DISTINCT stream_name, shard_id, partition_key AS partitionKey,
       sequence_number AS sequenceNumber, data AS recordData
FROM shard_records
"""

DECODE_UTF8_SQL = """
SELECT stream_name, shard_id, sequence_number, partition_key, landed_at, try(decode(data)) AS text
FROM shard_records
"""

RECORD_LOG_SINK_SQL = """
WITH r AS (SELECT DISTINCT stream_name, shard_id, sequence_number, partition_key, data FROM shard_records)
SELECT stream_name, shard_id, sequence_number,
       'partitionKey=' || partition_key || ',  sequenceNumber=' || sequence_number
       || ', data=' || coalesce(try(decode(data)), 'null') AS line
FROM r
"""

MESSAGE_ID_BUILD_SQL = """
SELECT DISTINCT stream_name, shard_id, sequence_number, shard_id || ':' || sequence_number AS message_id
FROM shard_records
"""

MESSAGE_ID_SPLIT_SQL = """
WITH ids AS (
  SELECT DISTINCT app_name, stream_name, shard_id || ':' || sequence_number AS message_id
  FROM delivery_receipts
),
parts AS (
  SELECT *, regexp_extract(message_id, '^(.*):[^:]*$', 1) AS shard_id,
         regexp_extract(message_id, ':([^:]*)$', 1) AS sequence_number
  FROM ids
),
known AS (SELECT DISTINCT stream_name, shard_id, sequence_number FROM shard_records)
SELECT p.app_name, p.stream_name, p.message_id, p.shard_id, p.sequence_number,
       k.sequence_number IS NOT NULL AS known
FROM parts p LEFT JOIN known k ON k.stream_name = p.stream_name AND k.shard_id = p.shard_id
                              AND k.sequence_number = p.sequence_number
"""

CONFIG_VALIDATION_SQL = """
SELECT prefix, app_name, len(problems) = 0 AS valid, problems FROM (
  SELECT prefix, app_name, list_sort(list_filter([
      CASE WHEN NOT coalesce(checkpoint_interval_ms > 0, false) THEN 'checkpoint_interval_ms' END,
      CASE WHEN NOT coalesce(initial_position IN ('LATEST', 'TRIM_HORIZON'), false) THEN 'initial_position' END,
      CASE WHEN NOT coalesce(max_records_per_call > 0, false) THEN 'max_records_per_call' END,
      CASE WHEN region IS NULL THEN 'region' END,
      CASE WHEN coalesce(retry_limit < 0, true) THEN 'retry_limit' END,
      CASE WHEN coalesce(stream_name = '', true) THEN 'stream_name' END,
      CASE WHEN NOT coalesce(task_count > 0, false) THEN 'task_count' END
  ], lambda x: x IS NOT NULL)) AS problems
  FROM consumer_apps
)
"""

CATALOG_CTE = f"""
entries AS (
  SELECT listing_id, page_no, stream_name, unnest(shards) AS e FROM shard_listing
),
latest AS (
  SELECT listing_id, stream_name, e.shard_id AS shard_id, arg_max(e, page_no) AS e
  FROM entries GROUP BY 1, 2, 3
),
first_page AS (
  SELECT listing_id, arg_min(listed_at, page_no) AS listed_at FROM shard_listing GROUP BY 1
),
catalog AS (
  SELECT l.listing_id, l.stream_name, f.listed_at, l.shard_id,
         l.e.parent_shard_id AS parent_shard_id,
         l.e.adjacent_parent_shard_id AS adjacent_parent_shard_id,
         l.e.starting_hash_key AS starting_hash_key, l.e.ending_hash_key AS ending_hash_key,
         l.e.starting_sequence_number AS starting_sequence_number,
         l.e.ending_sequence_number AS ending_sequence_number,
         l.e.ending_sequence_number IS NOT NULL AS closed,
         {_shard_index('l.shard_id')} AS shard_index
  FROM latest l JOIN first_page f USING (listing_id)
)"""

SHARD_CATALOG_SQL = f"""
WITH {CATALOG_CTE}
SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY shard_index, shard_id)::INTEGER AS shard_rank
FROM catalog
"""

LISTING_CHANGES_SQL = f"""
WITH {CATALOG_CTE},
lst AS (SELECT DISTINCT stream_name, listing_id, listed_at FROM catalog),
pairs AS (
  SELECT stream_name, listing_id,
         lag(listing_id) OVER (PARTITION BY stream_name ORDER BY listed_at, listing_id) AS previous_listing_id
  FROM lst
),
now AS (SELECT p.*, c.shard_id, c.closed FROM pairs p JOIN catalog c USING (listing_id)
        WHERE p.previous_listing_id IS NOT NULL),
before AS (SELECT p.*, c.shard_id, c.closed FROM pairs p JOIN catalog c ON c.listing_id = p.previous_listing_id)
SELECT coalesce(n.stream_name, b.stream_name) AS stream_name,
       coalesce(n.listing_id, b.listing_id) AS listing_id,
       coalesce(n.previous_listing_id, b.previous_listing_id) AS previous_listing_id,
       coalesce(n.shard_id, b.shard_id) AS shard_id,
       CASE WHEN b.shard_id IS NULL THEN 'added'
            WHEN n.shard_id IS NULL THEN 'dropped'
            WHEN NOT b.closed AND n.closed THEN 'closed' END AS change
FROM now n FULL OUTER JOIN before b
  ON n.listing_id = b.listing_id AND n.shard_id = b.shard_id
WHERE CASE WHEN b.shard_id IS NULL THEN 'added'
           WHEN n.shard_id IS NULL THEN 'dropped'
           WHEN NOT b.closed AND n.closed THEN 'closed' END IS NOT NULL
"""

SEEK_REQUEST_VALIDATION_SQL = f"""
WITH {CATALOG_CTE},
known AS (SELECT DISTINCT stream_name, shard_id FROM catalog),
r AS (
  SELECT p.request_id,
         CASE WHEN p.mode NOT IN ('TRIM_HORIZON', 'LATEST', 'AT_SEQUENCE_NUMBER', 'AFTER_SEQUENCE_NUMBER') THEN 'unknown_mode'
              WHEN p.mode IN ('AT_SEQUENCE_NUMBER', 'AFTER_SEQUENCE_NUMBER') AND p.sequence_number IS NULL THEN 'missing_sequence'
              WHEN p.sequence_number IS NOT NULL AND NOT regexp_full_match(p.sequence_number, '[0-9]+') THEN 'bad_sequence'
              WHEN k.shard_id IS NULL THEN 'unknown_shard'
              WHEN p.mode IN ('TRIM_HORIZON', 'LATEST') AND p.sequence_number IS NOT NULL THEN 'sequence_ignored'
         END AS reason
  FROM seek_positions p LEFT JOIN known k ON k.stream_name = p.stream_name AND k.shard_id = p.shard_id
)
SELECT request_id, reason IS NULL OR reason = 'sequence_ignored' AS valid, reason FROM r
"""

_SEEK_RECORDS = f"""
rec AS (
  SELECT DISTINCT stream_name, shard_id, sequence_number, partition_key, data,
         {_key('sequence_number')} AS k
  FROM shard_records
)"""

SEEK_TRIM_HORIZON_SQL = f"""
WITH {_SEEK_RECORDS}
SELECT p.request_id, rec.shard_id, rec.sequence_number, rec.partition_key, rec.data,
       row_number() OVER (PARTITION BY p.request_id ORDER BY rec.k)::BIGINT AS rank
FROM seek_positions p JOIN rec ON rec.stream_name = p.stream_name AND rec.shard_id = p.shard_id
WHERE p.mode = 'TRIM_HORIZON'
"""


def _seek_from(mode: str, op: str) -> str:
    return f"""
WITH {_SEEK_RECORDS}
SELECT p.request_id, rec.shard_id, rec.sequence_number, rec.partition_key, rec.data,
       row_number() OVER (PARTITION BY p.request_id ORDER BY rec.k)::BIGINT AS rank
FROM seek_positions p JOIN rec ON rec.stream_name = p.stream_name AND rec.shard_id = p.shard_id
WHERE p.mode = '{mode}' AND regexp_full_match(p.sequence_number, '[0-9]+')
  AND rec.k {op} {_key('p.sequence_number')}
"""


SEEK_AT_SEQUENCE_SQL = _seek_from("AT_SEQUENCE_NUMBER", ">=")
SEEK_AFTER_SEQUENCE_SQL = _seek_from("AFTER_SEQUENCE_NUMBER", ">")

SEEK_LATEST_SQL = f"""
WITH {_SEEK_RECORDS},
req AS (SELECT * FROM seek_positions WHERE mode = 'LATEST'),
tips AS (
  SELECT q.request_id, max({_key('r.sequence_number')}) AS tk,
         arg_max(r.sequence_number, {_key('r.sequence_number')}) AS tip_sequence_number
  FROM req q JOIN shard_records r ON r.stream_name = q.stream_name AND r.shard_id = q.shard_id
  WHERE r.landed_at <= q.requested_at
  GROUP BY 1
)
SELECT q.request_id, rec.shard_id, t.tip_sequence_number, rec.sequence_number, rec.partition_key,
       rec.data, row_number() OVER (PARTITION BY q.request_id ORDER BY rec.k)::BIGINT AS rank
FROM req q
JOIN rec ON rec.stream_name = q.stream_name AND rec.shard_id = q.shard_id
LEFT JOIN tips t ON t.request_id = q.request_id
WHERE t.tk IS NULL OR rec.k > t.tk
"""

STATE_IMPORT_CHECKPOINTS_SQL = """
WITH n AS (
  SELECT path, json,
         coalesce(CASE WHEN json_valid(json) THEN json_type(json) = 'OBJECT'
                       AND json_type(json, '$.checkpoint') = 'VARCHAR' END, false) AS valid
  FROM state_nodes
  WHERE regexp_full_match(path, '/(.+)/([^/]+)/([^/]+)/([^/]+)/state')
)
SELECT regexp_extract(path, '^/(.+)/([^/]+)/([^/]+)/([^/]+)/state$', 1) AS prefix,
       regexp_extract(path, '^/(.+)/([^/]+)/([^/]+)/([^/]+)/state$', 2) AS app_name,
       regexp_extract(path, '^/(.+)/([^/]+)/([^/]+)/([^/]+)/state$', 3) AS stream_name,
       regexp_extract(path, '^/(.+)/([^/]+)/([^/]+)/([^/]+)/state$', 4) AS shard_id,
       CASE WHEN valid THEN nullif(json_extract_string(CASE WHEN valid THEN json END, '$.checkpoint'), '') END
         AS sequence_number,
       valid
FROM n
"""

CHECKPOINT_REGRESSIONS_SQL = f"""
WITH c AS (
  SELECT DISTINCT prefix, app_name, stream_name, shard_id, committed_at, sequence_number FROM checkpoint_commits
),
p AS (
  SELECT c.*,
         (SELECT max({{'k': {_key('e.sequence_number')}, 's': e.sequence_number}}) FROM c e
           WHERE e.prefix = c.prefix AND e.app_name = c.app_name AND e.stream_name = c.stream_name
             AND e.shard_id = c.shard_id AND e.committed_at < c.committed_at
             AND e.sequence_number <> '') AS prev
  FROM c
)
SELECT prefix, app_name, stream_name, shard_id, committed_at, sequence_number, prev.s AS previous_max,
       CASE WHEN sequence_number = '' THEN 'reset' ELSE 'backwards' END AS kind
FROM p
WHERE prev IS NOT NULL AND (sequence_number = '' OR {_key('sequence_number')} < prev.k)
"""

_HIGHEST_COMMIT_CTE = f"""
hc AS (
  SELECT prefix, app_name, stream_name, shard_id,
         max_by(sequence_number, {{'k': {_key('sequence_number')}, 't': committed_at}})
           FILTER (WHERE sequence_number <> '') AS checkpoint
  FROM checkpoint_commits GROUP BY 1, 2, 3, 4
),
rec AS (
  SELECT stream_name, shard_id, sequence_number, min(landed_at) AS first_landed_at,
         {_key('sequence_number')} AS k
  FROM shard_records GROUP BY 1, 2, 3
)"""

CONSUMER_LAG_SQL = f"""
WITH {_HIGHEST_COMMIT_CTE},
behind AS (
  SELECT h.prefix, h.app_name, h.stream_name, h.shard_id, count(r.k) AS n
  FROM hc h JOIN rec r ON r.stream_name = h.stream_name AND r.shard_id = h.shard_id
  WHERE h.checkpoint IS NULL OR r.k > {_key('h.checkpoint')}
  GROUP BY 1, 2, 3, 4
),
newest AS (SELECT stream_name, shard_id, max(first_landed_at) AS t FROM rec GROUP BY 1, 2)
SELECT h.prefix, h.app_name, h.stream_name, h.shard_id, h.checkpoint,
       coalesce(b.n, 0)::BIGINT AS behind,
       CASE WHEN cr.first_landed_at IS NULL THEN NULL
            WHEN coalesce(b.n, 0) = 0 THEN 0.0
            ELSE (epoch_us(nw.t) - epoch_us(cr.first_landed_at)) / 1000000.0 END::DOUBLE AS lag_seconds
FROM hc h
LEFT JOIN behind b USING (prefix, app_name, stream_name, shard_id)
LEFT JOIN newest nw ON nw.stream_name = h.stream_name AND nw.shard_id = h.shard_id
LEFT JOIN rec cr ON cr.stream_name = h.stream_name AND cr.shard_id = h.shard_id
                AND cr.sequence_number = h.checkpoint
"""

SHARD_DRAINED_SQL = f"""
WITH {_HIGHEST_COMMIT_CTE}, {CATALOG_CTE},
closed AS (
  SELECT stream_name, shard_id, arg_max(closed, {{'t': listed_at, 'l': listing_id}}) AS closed
  FROM catalog GROUP BY 1, 2
),
left_after AS (
  SELECT h.prefix, h.app_name, h.stream_name, h.shard_id, count(r.k) AS n
  FROM hc h JOIN rec r ON r.stream_name = h.stream_name AND r.shard_id = h.shard_id
  WHERE h.checkpoint IS NULL OR r.k > {_key('h.checkpoint')}
  GROUP BY 1, 2, 3, 4
)
SELECT h.prefix, h.app_name, h.stream_name, h.shard_id, h.checkpoint,
       coalesce(c.closed, false) AS closed, coalesce(a.n, 0)::BIGINT AS remaining,
       coalesce(c.closed, false) AND coalesce(a.n, 0) = 0 AS drained
FROM hc h
LEFT JOIN left_after a USING (prefix, app_name, stream_name, shard_id)
LEFT JOIN closed c ON c.stream_name = h.stream_name AND c.shard_id = h.shard_id
"""

STATE_EXPORT_SQL = f"""
WITH hc AS (
  SELECT prefix, app_name, stream_name, shard_id,
         max_by(sequence_number, {{'k': {_key('sequence_number')}, 't': committed_at}})
           FILTER (WHERE sequence_number <> '') AS checkpoint
  FROM checkpoint_commits GROUP BY 1, 2, 3, 4
)
SELECT '/' || prefix || '/' || app_name || '/' || stream_name || '/' || shard_id || '/state' AS path,
       '{{"checkpoint":"' || coalesce(checkpoint, '') || '"}}' AS json
FROM hc
UNION ALL
SELECT '/' || prefix || '/' || app_name || '/' || stream_name || '/shardList' AS path,
       '{{"shardList":[' || string_agg('"' || shard_id || '"', ',' ORDER BY {_shard_index('shard_id')}, shard_id) || ']}}' AS json
FROM hc GROUP BY prefix, app_name, stream_name
"""

HOT_KEYS_TOP_SQL = """
WITH r AS (SELECT DISTINCT stream_name, shard_id, sequence_number, partition_key FROM shard_records),
k AS (
  SELECT stream_name, partition_key, count(*) AS records, list_sort(list(DISTINCT shard_id)) AS shards
  FROM r GROUP BY 1, 2
),
t AS (SELECT stream_name, count(*) AS total FROM r GROUP BY 1),
ranked AS (
  SELECT k.*, row_number() OVER (PARTITION BY stream_name ORDER BY records DESC,
                                 encode(partition_key)) AS rank
  FROM k
)
SELECT ranked.stream_name, rank::INTEGER AS rank, partition_key, records::BIGINT AS records,
       (records / total)::DOUBLE AS share, shards
FROM ranked JOIN t USING (stream_name) WHERE rank <= 10
"""

SHARD_HOURLY_VOLUME_SQL = """
WITH r AS (
  SELECT stream_name, shard_id, sequence_number, any_value(partition_key) AS partition_key,
         any_value(data) AS data, min(landed_at) AS first_landed_at
  FROM shard_records GROUP BY 1, 2, 3
)
SELECT stream_name, shard_id, date_trunc('hour', first_landed_at) AS hour,
       count(*)::BIGINT AS records, sum(octet_length(data))::BIGINT AS bytes,
       count(DISTINCT partition_key)::BIGINT AS keys
FROM r GROUP BY 1, 2, 3
"""

LANDING_LATENESS_SQL = f"""
WITH r AS (
  SELECT stream_name, shard_id, sequence_number, min(landed_at) AS first_landed_at,
         {_key('sequence_number')} AS k
  FROM shard_records GROUP BY 1, 2, 3
),
w AS (
  SELECT *, min(first_landed_at) OVER (PARTITION BY stream_name, shard_id ORDER BY k DESC
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM r
)
SELECT stream_name, shard_id, sequence_number, first_landed_at,
       (epoch_us(first_landed_at) - epoch_us(m)) / 1000000.0 AS lateness_seconds
FROM w WHERE m < first_landed_at
"""


_IMPORT_CTE = """
imp AS (
  SELECT regexp_extract(path, '^/(.+)/([^/]+)/([^/]+)/([^/]+)/state$', 1) AS prefix,
         regexp_extract(path, '^/(.+)/([^/]+)/([^/]+)/([^/]+)/state$', 2) AS app_name,
         regexp_extract(path, '^/(.+)/([^/]+)/([^/]+)/([^/]+)/state$', 3) AS stream_name,
         regexp_extract(path, '^/(.+)/([^/]+)/([^/]+)/([^/]+)/state$', 4) AS shard_id,
         coalesce(CASE WHEN json_valid(json) THEN json_type(json) = 'OBJECT'
                       AND json_type(json, '$.checkpoint') = 'VARCHAR' END, false) AS valid,
         CASE WHEN json_valid(json) THEN json END AS j
  FROM state_nodes
  WHERE regexp_full_match(path, '/(.+)/([^/]+)/([^/]+)/([^/]+)/state')
),
ck AS (
  SELECT prefix, app_name, stream_name, shard_id, valid,
         CASE WHEN valid THEN nullif(json_extract_string(CASE WHEN valid THEN j END, '$.checkpoint'), '') END
           AS sequence_number
  FROM imp
)"""

_RECORD_KEYS_CTE = f"""
rk AS (
  SELECT stream_name, shard_id, sequence_number, min(landed_at) AS first_landed_at,
         {_key('sequence_number')} AS k
  FROM shard_records GROUP BY 1, 2, 3
),
tips AS (
  SELECT stream_name, shard_id, max(k) AS tk, arg_max(sequence_number, k) AS tip FROM rk GROUP BY 1, 2
)"""

_NEWEST_CTE = """
newest_id AS (
  SELECT stream_name, arg_max(listing_id, {'t': listed_at, 'l': listing_id}) AS listing_id
  FROM (SELECT DISTINCT stream_name, listing_id, listed_at FROM catalog) GROUP BY 1
),
newest AS (SELECT c.* FROM catalog c JOIN newest_id USING (stream_name, listing_id))"""

_EDGES_CTE = """
entries_all AS (SELECT stream_name, unnest(shards) AS e FROM shard_listing),
edges AS (
  SELECT DISTINCT stream_name, e.parent_shard_id AS parent, e.shard_id AS child
  FROM entries_all WHERE e.parent_shard_id IS NOT NULL
  UNION
  SELECT DISTINCT stream_name, e.adjacent_parent_shard_id AS parent, e.shard_id AS child
  FROM entries_all WHERE e.adjacent_parent_shard_id IS NOT NULL
),
known AS (
  SELECT DISTINCT stream_name, e.shard_id AS shard_id FROM entries_all
  UNION SELECT DISTINCT stream_name, e.parent_shard_id FROM entries_all WHERE e.parent_shard_id IS NOT NULL
  UNION SELECT DISTINCT stream_name, e.adjacent_parent_shard_id FROM entries_all
        WHERE e.adjacent_parent_shard_id IS NOT NULL
),
walk(stream_name, ancestor, descendant, depth) AS (
  SELECT stream_name, parent, child, 1 FROM edges
  UNION
  SELECT w.stream_name, w.ancestor, e.child, w.depth + 1
  FROM walk w JOIN edges e ON e.stream_name = w.stream_name AND e.parent = w.descendant
)"""

_SHARD_LISTS_CTE = """
sl_nodes AS (
  SELECT path,
         CASE WHEN json_valid(json) AND json_type(json) = 'OBJECT'
                   AND json_type(json, '$.shardList') = 'ARRAY'
              THEN json_extract_string(json, '$.shardList[*]') END AS ids
  FROM state_nodes WHERE regexp_full_match(path, '/(.+)/([^/]+)/([^/]+)/shardList')
),
sl_elems AS (
  SELECT path, generate_subscripts(ids, 1) - 1 AS position, unnest(ids) AS shard_id
  FROM sl_nodes WHERE ids IS NOT NULL
),
lists AS (
  SELECT regexp_extract(path, '^/(.+)/([^/]+)/([^/]+)/shardList$', 1) AS prefix,
         regexp_extract(path, '^/(.+)/([^/]+)/([^/]+)/shardList$', 2) AS app_name,
         regexp_extract(path, '^/(.+)/([^/]+)/([^/]+)/shardList$', 3) AS stream_name,
         position::INTEGER AS position, shard_id
  FROM sl_elems
)"""

STATE_IMPORT_SHARD_LISTS_SQL = f"""
WITH {_SHARD_LISTS_CTE}
SELECT * FROM lists
"""

CHECKPOINT_UPSERT_SQL = f"""
WITH {_IMPORT_CTE},
stored AS (SELECT prefix, app_name, stream_name, shard_id, sequence_number FROM ck WHERE valid),
new AS (
  SELECT prefix, app_name, stream_name, shard_id,
         nullif(arg_max(sequence_number, {{'t': committed_at,
                'k': CASE WHEN sequence_number = '' THEN '' ELSE {_key('sequence_number')} END}}), '')
           AS sequence_number
  FROM checkpoint_commits GROUP BY 1, 2, 3, 4
),
m AS (
  SELECT coalesce(s.prefix, n.prefix) AS prefix, coalesce(s.app_name, n.app_name) AS app_name,
         coalesce(s.stream_name, n.stream_name) AS stream_name, coalesce(s.shard_id, n.shard_id) AS shard_id,
         s.sequence_number AS stored_sequence_number, n.sequence_number AS new_sequence_number
  FROM stored s FULL OUTER JOIN new n
    ON s.prefix = n.prefix AND s.app_name = n.app_name AND s.stream_name = n.stream_name AND s.shard_id = n.shard_id
),
r AS (
  SELECT *, CASE WHEN stored_sequence_number IS NULL THEN new_sequence_number
                 WHEN new_sequence_number IS NULL THEN stored_sequence_number
                 WHEN {_key('new_sequence_number')} > {_key('stored_sequence_number')} THEN new_sequence_number
                 ELSE stored_sequence_number END AS sequence_number
  FROM m
)
SELECT *, sequence_number IS DISTINCT FROM stored_sequence_number AS changed FROM r
"""

STALE_CHECKPOINTS_SQL = f"""
WITH {_IMPORT_CTE}, {CATALOG_CTE}, {_RECORD_KEYS_CTE},
listed AS (SELECT DISTINCT stream_name, shard_id FROM catalog),
c AS (
  SELECT ck.*,
         CASE WHEN NOT ck.valid THEN 'unreadable'
              WHEN l.shard_id IS NULL THEN 'unknown_shard'
              WHEN NOT regexp_full_match(ck.sequence_number, '[0-9]+') THEN 'not_numeric'
              WHEN t.tk IS NULL OR {_key('ck.sequence_number')} > t.tk THEN 'beyond_tip'
         END AS issue
  FROM ck
  LEFT JOIN listed l ON l.stream_name = ck.stream_name AND l.shard_id = ck.shard_id
  LEFT JOIN tips t ON t.stream_name = ck.stream_name AND t.shard_id = ck.shard_id
  WHERE NOT ck.valid OR ck.sequence_number IS NOT NULL
)
SELECT prefix, app_name, stream_name, shard_id, sequence_number, issue FROM c WHERE issue IS NOT NULL
"""

RESUME_FROM_CHECKPOINT_SQL = f"""
WITH {_IMPORT_CTE}, {_RECORD_KEYS_CTE},
as_of AS (SELECT max(landed_at) AS t FROM shard_records),
shards AS (
  SELECT stream_name, shard_id, max(k) FILTER (WHERE first_landed_at <= (SELECT t FROM as_of)) AS tk
  FROM rk GROUP BY 1, 2
),
pos AS (
  SELECT a.prefix, a.app_name, a.stream_name, s.shard_id, upper(a.initial_position) AS init, s.tk,
         c.valid, c.sequence_number AS ckv,
         coalesce(c.valid = false, false) AS err,
         c.sequence_number IS NOT NULL AND coalesce(c.valid, false) AS has_ck
  FROM consumer_apps a JOIN shards s ON s.stream_name = a.stream_name
  LEFT JOIN ck c ON c.prefix = a.prefix AND c.app_name = a.app_name
               AND c.stream_name = a.stream_name AND c.shard_id = s.shard_id
),
starts AS (
  SELECT *, CASE WHEN has_ck THEN {_key('ckv')} WHEN init = 'LATEST' THEN tk END AS start_k FROM pos
)
SELECT p.prefix, p.app_name, p.stream_name, p.shard_id,
       CASE WHEN p.err THEN 'ERROR' WHEN p.has_ck THEN 'AFTER_SEQUENCE_NUMBER' ELSE p.init END AS start_mode,
       CASE WHEN p.has_ck THEN p.ckv END AS start_sequence_number,
       CASE WHEN p.err THEN NULL ELSE
         (SELECT count(*) FROM rk r WHERE r.stream_name = p.stream_name AND r.shard_id = p.shard_id
            AND (p.start_k IS NULL OR r.k > p.start_k)) END::BIGINT AS records_to_read
FROM starts p
"""

RESHARD_REFRESH_SQL = f"""
WITH {_SHARD_LISTS_CTE}, {_IMPORT_CTE}, {CATALOG_CTE}, {_NEWEST_CTE},
apps AS (SELECT prefix, app_name, stream_name, upper(initial_position) AS init FROM consumer_apps),
old AS (
  SELECT DISTINCT l.prefix, l.app_name, l.stream_name, l.shard_id
  FROM lists l JOIN apps a USING (prefix, app_name, stream_name)
),
cur AS (
  SELECT DISTINCT a.prefix, a.app_name, a.stream_name, n.shard_id
  FROM apps a JOIN newest n USING (stream_name)
),
both_sets AS (
  SELECT coalesce(o.prefix, c.prefix) AS prefix, coalesce(o.app_name, c.app_name) AS app_name,
         coalesce(o.stream_name, c.stream_name) AS stream_name, coalesce(o.shard_id, c.shard_id) AS shard_id,
         CASE WHEN o.shard_id IS NOT NULL AND c.shard_id IS NOT NULL THEN 'kept'
              WHEN c.shard_id IS NOT NULL THEN 'added' ELSE 'removed' END AS status
  FROM old o FULL OUTER JOIN cur c
    ON o.prefix = c.prefix AND o.app_name = c.app_name AND o.stream_name = c.stream_name AND o.shard_id = c.shard_id
)
SELECT b.prefix, b.app_name, b.stream_name, b.shard_id, b.status,
       CASE WHEN b.status = 'removed' THEN NULL
            WHEN k.sequence_number IS NOT NULL THEN 'AFTER_SEQUENCE_NUMBER' ELSE a.init END AS start_mode,
       CASE WHEN b.status <> 'removed' THEN k.sequence_number END AS start_sequence_number
FROM both_sets b
LEFT JOIN apps a USING (prefix, app_name, stream_name)
LEFT JOIN ck k ON k.valid AND k.prefix = b.prefix AND k.app_name = b.app_name
              AND k.stream_name = b.stream_name AND k.shard_id = b.shard_id
"""

RESUME_GAP_AFTER_TRIM_SQL = f"""
WITH {_IMPORT_CTE}, {CATALOG_CTE}, {_NEWEST_CTE}, {_RECORD_KEYS_CTE},
gone AS (
  SELECT DISTINCT c.stream_name, c.shard_id FROM catalog c
  WHERE NOT EXISTS (SELECT 1 FROM newest n WHERE n.stream_name = c.stream_name AND n.shard_id = c.shard_id)
)
SELECT k.prefix, k.app_name, k.stream_name, k.shard_id, k.sequence_number,
       (SELECT count(*) FROM rk r WHERE r.stream_name = k.stream_name AND r.shard_id = k.shard_id
          AND r.k > {_key('k.sequence_number')})::BIGINT AS unread,
       t.tip AS last_sequence
FROM ck k JOIN gone g USING (stream_name, shard_id)
LEFT JOIN tips t USING (stream_name, shard_id)
WHERE k.valid AND k.sequence_number IS NOT NULL
"""

PARENT_BEFORE_CHILD_SQL = f"""
WITH {_EDGES_CTE},
per AS (
  SELECT app_name, stream_name, shard_id,
         arg_max(logged_at, receipt_no) AS last_parent_receipt,
         arg_min(logged_at, receipt_no) FILTER (WHERE kind = 'emit') AS first_child_emit
  FROM delivery_receipts GROUP BY 1, 2, 3
)
SELECT p.app_name, e.stream_name, e.parent AS parent_shard_id, e.child AS child_shard_id,
       p.last_parent_receipt, c.first_child_emit
FROM edges e
JOIN per p ON p.stream_name = e.stream_name AND p.shard_id = e.parent
JOIN per c ON c.app_name = p.app_name AND c.stream_name = e.stream_name AND c.shard_id = e.child
WHERE c.first_child_emit < p.last_parent_receipt
"""

SHARD_LINEAGE_SQL = f"""
WITH {CATALOG_CTE},
merges AS (
  SELECT c.listing_id, p AS parent, c.shard_id AS child, 'merge' AS kind
  FROM catalog c, unnest([c.parent_shard_id, c.adjacent_parent_shard_id]) AS t(p)
  WHERE c.parent_shard_id IS NOT NULL AND c.adjacent_parent_shard_id IS NOT NULL
    AND EXISTS (SELECT 1 FROM catalog x WHERE x.listing_id = c.listing_id AND x.shard_id = c.parent_shard_id)
    AND EXISTS (SELECT 1 FROM catalog x WHERE x.listing_id = c.listing_id AND x.shard_id = c.adjacent_parent_shard_id)
),
splits AS (
  SELECT c.listing_id, c.parent_shard_id AS parent, c.shard_id AS child, 'split' AS kind
  FROM catalog c
  WHERE c.parent_shard_id IS NOT NULL AND c.adjacent_parent_shard_id IS NULL
    AND EXISTS (SELECT 1 FROM catalog x WHERE x.listing_id = c.listing_id AND x.shard_id = c.parent_shard_id)
)
SELECT listing_id, parent AS shard_id, min(kind) AS kind, list_sort(list(DISTINCT child)) AS children
FROM (SELECT * FROM merges UNION ALL SELECT * FROM splits) GROUP BY 1, 2
"""

LINEAGE_DESCENDANTS_SQL = f"""
WITH RECURSIVE {_EDGES_CTE}
SELECT stream_name, ancestor, descendant, min(depth)::INTEGER AS depth FROM walk GROUP BY 1, 2, 3
"""

SHARD_GENERATION_SQL = f"""
WITH RECURSIVE {_EDGES_CTE},
roots AS (SELECT k.* FROM known k WHERE NOT EXISTS
          (SELECT 1 FROM edges e WHERE e.stream_name = k.stream_name AND e.child = k.shard_id)),
from_roots AS (
  SELECT w.stream_name, w.descendant AS shard_id, max(w.depth) AS generation,
         list_sort(list(DISTINCT w.ancestor)) AS roots
  FROM walk w JOIN roots r ON r.stream_name = w.stream_name AND r.shard_id = w.ancestor
  GROUP BY 1, 2
)
SELECT k.stream_name, k.shard_id,
       CASE WHEN r.shard_id IS NOT NULL THEN 0 ELSE f.generation END::INTEGER AS generation,
       CASE WHEN r.shard_id IS NOT NULL THEN [k.shard_id] ELSE coalesce(f.roots, []) END AS roots
FROM known k
LEFT JOIN roots r ON r.stream_name = k.stream_name AND r.shard_id = k.shard_id
LEFT JOIN from_roots f ON f.stream_name = k.stream_name AND f.shard_id = k.shard_id
"""

OPEN_SUCCESSORS_SQL = f"""
WITH RECURSIVE {_EDGES_CTE}, {CATALOG_CTE}, {_NEWEST_CTE},
open_now AS (SELECT DISTINCT stream_name, shard_id FROM newest WHERE NOT closed),
reach AS (
  SELECT w.stream_name, w.ancestor, w.descendant, w.depth FROM walk w
  JOIN open_now o ON o.stream_name = w.stream_name AND o.shard_id = w.descendant
  UNION ALL
  SELECT stream_name, shard_id, shard_id, 0 FROM open_now
),
agg AS (
  SELECT stream_name, ancestor AS shard_id, list_sort(list(DISTINCT descendant)) AS successors,
         max(depth) AS depth
  FROM reach GROUP BY 1, 2
)
SELECT k.stream_name, k.shard_id, coalesce(a.successors, []) AS successors, a.depth::INTEGER AS depth
FROM known k LEFT JOIN agg a USING (stream_name, shard_id)
"""

KEY_SHARD_MISMATCH_SQL = f"""
WITH {CATALOG_CTE},
ranges AS (
  SELECT stream_name, shard_id,
         lpad(lower(to_hex(arg_max(starting_hash_key, listed_at)::UHUGEINT)), 32, '0') AS lo,
         lpad(lower(to_hex(arg_max(ending_hash_key, listed_at)::UHUGEINT)), 32, '0') AS hi
  FROM catalog GROUP BY 1, 2
),
r AS (SELECT DISTINCT stream_name, shard_id, sequence_number, partition_key FROM shard_records)
SELECT r.stream_name, r.shard_id, r.sequence_number, r.partition_key, g.shard_id IS NOT NULL AS in_listing
FROM r LEFT JOIN ranges g ON g.stream_name = r.stream_name AND g.shard_id = r.shard_id
WHERE g.shard_id IS NULL OR md5(r.partition_key) < g.lo OR md5(r.partition_key) > g.hi
"""

SHARD_SCAN_SQL = """
SELECT stream_name, shard_id, sequence_number, partition_key, data, landed_at
FROM shard_records WHERE stream_name = 'telemetry-ingest'
"""

LAND_AND_VALIDATE_RECORDS_SQL = f"""
WITH ok AS (
  SELECT * FROM shard_records
  WHERE stream_name IS NOT NULL AND shard_id IS NOT NULL AND sequence_number IS NOT NULL
    AND partition_key IS NOT NULL AND data IS NOT NULL AND landed_at IS NOT NULL
    AND regexp_full_match(shard_id, 'shardId-[0-9]+') AND regexp_full_match(sequence_number, '[0-9]+')
)
SELECT stream_name, shard_id, sequence_number, any_value(partition_key) AS partition_key,
       any_value(data) AS data, min(landed_at) AS first_landed_at, count(*)::BIGINT AS landings,
       {_shard_index('shard_id')} AS shard_index, {_key('sequence_number')} AS sequence_key
FROM ok GROUP BY stream_name, shard_id, sequence_number
"""


SCHEME_ENVELOPE_SQL = """
SELECT DISTINCT stream_name, shard_id, partition_key AS partitionKey,
       {'partition_key': partition_key, 'sequence_number': sequence_number, 'data': data} AS record
FROM shard_records
"""

CONSUME_FROM_POSITIONS_SQL = f"""
WITH {_IMPORT_CTE}, {_RECORD_KEYS_CTE},
app AS (
  SELECT * FROM consumer_apps WHERE prefix = 'stream_consumer_state' AND app_name = 'usage-rollup'
),
as_of AS (SELECT max(landed_at) AS t FROM shard_records),
starts AS (
  SELECT s.stream_name, s.shard_id,
         CASE WHEN c.sequence_number IS NOT NULL AND c.valid THEN {_key('c.sequence_number')}
              WHEN upper(a.initial_position) = 'LATEST' THEN
                (SELECT max(r.k) FROM rk r WHERE r.stream_name = s.stream_name AND r.shard_id = s.shard_id
                   AND r.first_landed_at <= (SELECT t FROM as_of)) END AS start_k
  FROM app a JOIN (SELECT DISTINCT stream_name, shard_id FROM rk) s ON s.stream_name = a.stream_name
  LEFT JOIN ck c ON c.prefix = a.prefix AND c.app_name = a.app_name
               AND c.stream_name = a.stream_name AND c.shard_id = s.shard_id
),
rec AS (SELECT DISTINCT stream_name, shard_id, sequence_number, partition_key, data,
               {_key('sequence_number')} AS k FROM shard_records),
rd AS (
  SELECT r.* FROM rec r JOIN starts s USING (stream_name, shard_id)
  WHERE s.start_k IS NULL OR r.k > s.start_k
)
SELECT stream_name, shard_id, partition_key AS partitionKey,
       {{'partition_key': partition_key, 'sequence_number': sequence_number, 'data': data}} AS record,
       row_number() OVER (PARTITION BY stream_name, shard_id ORDER BY k, sequence_number)::BIGINT AS rank
FROM rd
"""


UNRESOLVED_AGE_SQL = f"""
WITH {STATUS_CTE},
emit_at AS (
  SELECT app_name, stream_name, shard_id, sequence_number,
         min(logged_at) FILTER (WHERE receipt_no = first_emit_no) AS first_emit_at
  FROM trace GROUP BY 1, 2, 3, 4
),
open_recs AS (
  SELECT s.*, e.first_emit_at, {_key('s.sequence_number')} AS k
  FROM status s JOIN emit_at e USING (app_name, stream_name, shard_id, sequence_number)
  WHERE s.status NOT IN ('acked', 'skipped')
),
per AS (
  SELECT app_name, stream_name, shard_id, count(*)::BIGINT AS unresolved,
         arg_min(sequence_number, k) AS oldest_sequence, min(first_emit_at) AS oldest_emit_at
  FROM open_recs GROUP BY 1, 2, 3
),
newest AS (SELECT app_name, stream_name, shard_id, max(logged_at) AS t FROM delivery_receipts GROUP BY 1, 2, 3)
SELECT p.*, (epoch_us(n.t) - epoch_us(p.oldest_emit_at)) / 1000000.0 AS age_seconds
FROM per p LEFT JOIN newest n USING (app_name, stream_name, shard_id)
"""

SHARD_KEY_SKEW_SQL = """
WITH r AS (SELECT DISTINCT stream_name, shard_id, sequence_number, partition_key FROM shard_records),
k AS (SELECT stream_name, shard_id, partition_key, count(*) AS n FROM r GROUP BY 1, 2, 3),
s AS (
  SELECT stream_name, shard_id, sum(n) AS records, count(*) AS keys, max(n) AS top_n
  FROM k GROUP BY 1, 2
),
t AS (
  SELECT k.stream_name, k.shard_id, min(k.partition_key) AS top_key
  FROM k JOIN s USING (stream_name, shard_id) WHERE k.n = s.top_n GROUP BY 1, 2
),
tot AS (SELECT stream_name, sum(records) AS total FROM s GROUP BY 1)
SELECT s.stream_name, s.shard_id, s.records::BIGINT AS records, s.keys::BIGINT AS keys,
       (s.records / tot.total)::DOUBLE AS shard_share, t.top_key, s.top_n::BIGINT AS top_key_records,
       (s.top_n / s.records)::DOUBLE AS top_key_share
FROM s JOIN t USING (stream_name, shard_id) JOIN tot USING (stream_name)
"""


HASH_RANGE_COVERAGE_SQL = f"""
WITH {CATALOG_CTE},
opened AS (
  SELECT listing_id, shard_id, starting_hash_key::UHUGEINT AS lo, ending_hash_key::UHUGEINT AS hi
  FROM catalog WHERE NOT closed
),
listings AS (SELECT DISTINCT listing_id FROM catalog),
cuts AS (
  SELECT listing_id, 0::UHUGEINT AS b FROM listings
  UNION SELECT listing_id, lo FROM opened
  UNION SELECT listing_id, hi + 1 FROM opened WHERE hi < '340282366920938463463374607431768211455'::UHUGEINT
),
segs AS (
  SELECT listing_id, b AS lo,
         coalesce(lead(b) OVER (PARTITION BY listing_id ORDER BY b) - 1,
                  '340282366920938463463374607431768211455'::UHUGEINT) AS hi
  FROM cuts
),
cov AS (
  SELECT s.listing_id, s.lo, s.hi,
         coalesce(list_sort(list(o.shard_id) FILTER (WHERE o.shard_id IS NOT NULL)), []) AS shards
  FROM segs s LEFT JOIN opened o ON o.listing_id = s.listing_id AND o.lo <= s.lo AND o.hi >= s.hi
  GROUP BY 1, 2, 3
)
SELECT listing_id, CASE WHEN len(shards) = 0 THEN 'gap' ELSE 'overlap' END AS kind,
       lo::VARCHAR AS lo, hi::VARCHAR AS hi, shards
FROM cov WHERE len(shards) <> 1
"""

REPLAY_IN_KEY_ORDER_SQL = f"""
WITH generation AS ({SHARD_GENERATION_SQL}),
recs AS (
  SELECT stream_name, shard_id, sequence_number, any_value(partition_key) AS partition_key, any_value(data) AS data
  FROM shard_records GROUP BY 1, 2, 3
)
SELECT r.stream_name, r.partition_key,
       row_number() OVER (PARTITION BY r.stream_name, r.partition_key
                          ORDER BY coalesce(g.generation, 0), {_shard_index('r.shard_id')}, {_key('r.sequence_number')}) AS key_order,
       r.shard_id, r.sequence_number, r.data
FROM recs r LEFT JOIN generation g ON g.stream_name = r.stream_name AND g.shard_id = r.shard_id
"""

_POSITIONS_CTE = f"""
positions AS (
  SELECT prefix, app_name, stream_name, shard_id, max({_key('sequence_number')}) AS k
  FROM checkpoint_commits WHERE sequence_number <> '' GROUP BY ALL
)"""

TRIM_LANDED_RECORDS_SQL = f"""
WITH {_POSITIONS_CTE},
consumers AS (SELECT DISTINCT prefix, app_name, stream_name FROM checkpoint_commits)
SELECT r.* FROM shard_records r
WHERE NOT EXISTS (SELECT 1 FROM consumers c WHERE c.stream_name = r.stream_name)
   OR EXISTS (
     SELECT 1 FROM consumers c LEFT JOIN positions p
       ON p.prefix = c.prefix AND p.app_name = c.app_name AND p.stream_name = c.stream_name AND p.shard_id = r.shard_id
     WHERE c.stream_name = r.stream_name AND (p.k IS NULL OR p.k < {_key('r.sequence_number')})
   )
"""

APPEND_LANDINGS_SQL = f"""
WITH recs AS (
  SELECT stream_name, shard_id, sequence_number, any_value(partition_key) AS partition_key, any_value(data) AS data,
         min(landed_at) AS landed_at
  FROM shard_records GROUP BY 1, 2, 3
)
SELECT *, CAST(landed_at AS DATE) AS landing_date,
       row_number() OVER (PARTITION BY stream_name, shard_id
                          ORDER BY CAST(landed_at AS DATE), {_key('sequence_number')}, sequence_number) AS arrival_no
FROM recs
"""

LAND_PULL_ROUNDS_SQL = """
WITH found AS (
  SELECT q.stream_name, q.shard_id, p.request_id, p.call_no, p.called_at, unnest(p.records) AS r
  FROM pull_pages p JOIN pull_requests q USING (request_id) WHERE p.outcome = 'page'
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY stream_name, shard_id, r.sequence_number
                               ORDER BY called_at, request_id, call_no) AS n
  FROM found WHERE r.sequence_number IS NOT NULL
)
SELECT stream_name, shard_id, r.sequence_number AS sequence_number, r.partition_key AS partition_key, r.data AS data,
       request_id, call_no, CAST(called_at AS DATE) AS landing_date
FROM ranked WHERE n = 1
"""

REDELIVER_LOST_RECORDS_SQL = f"""
WITH {STATUS_CTE}, {_POSITIONS_CTE},
first_seen AS (SELECT app_name, stream_name, shard_id, min({_key('sequence_number')}) AS f FROM status GROUP BY ALL),
recs AS (
  SELECT stream_name, shard_id, sequence_number, any_value(partition_key) AS partition_key, any_value(data) AS data
  FROM shard_records GROUP BY 1, 2, 3
)
SELECT p.prefix, p.app_name, r.stream_name, r.shard_id, r.sequence_number, coalesce(s.status, 'never_emitted') AS status,
       r.partition_key, r.data
FROM positions p
JOIN first_seen USING (app_name, stream_name, shard_id)
JOIN recs r ON r.stream_name = p.stream_name AND r.shard_id = p.shard_id AND {_key('r.sequence_number')} BETWEEN f AND k
LEFT JOIN status s ON s.app_name = p.app_name AND s.stream_name = r.stream_name AND s.shard_id = r.shard_id
                  AND s.sequence_number = r.sequence_number
WHERE s.status IS NULL OR s.status NOT IN ('acked', 'skipped')
"""

ORACLE_SQL: dict[str, str] = {
    "delivery_status": DELIVERY_STATUS_SQL,
    "safe_checkpoint": SAFE_CHECKPOINT_SQL,
    "restart_replay_estimate": RESTART_REPLAY_ESTIMATE_SQL,
    "retry_backlog": RETRY_BACKLOG_SQL,
    "duplicate_deliveries": DUPLICATE_DELIVERIES_SQL,
    "ignored_receipts": IGNORED_RECEIPTS_SQL,
    "retry_histogram": RETRY_HISTOGRAM_SQL,
    "order_violations": ORDER_VIOLATIONS_SQL,
    "log_order": LOG_ORDER_SQL,
    "shard_limit": SHARD_LIMIT_SQL,
    "fair_take": FAIR_TAKE_SQL,
    "scheme_flat": SCHEME_FLAT_SQL,
    "decode_utf8": DECODE_UTF8_SQL,
    "record_log_sink": RECORD_LOG_SINK_SQL,
    "message_id_build": MESSAGE_ID_BUILD_SQL,
    "message_id_split": MESSAGE_ID_SPLIT_SQL,
    "config_validation": CONFIG_VALIDATION_SQL,
    "seek_request_validation": SEEK_REQUEST_VALIDATION_SQL,
    "seek_trim_horizon": SEEK_TRIM_HORIZON_SQL,
    "seek_at_sequence": SEEK_AT_SEQUENCE_SQL,
    "seek_after_sequence": SEEK_AFTER_SEQUENCE_SQL,
    "seek_latest": SEEK_LATEST_SQL,
    "state_import_checkpoints": STATE_IMPORT_CHECKPOINTS_SQL,
    "checkpoint_regressions": CHECKPOINT_REGRESSIONS_SQL,
    "consumer_lag": CONSUMER_LAG_SQL,
    "shard_drained": SHARD_DRAINED_SQL,
    "state_export": STATE_EXPORT_SQL,
    "hot_keys_top": HOT_KEYS_TOP_SQL,
    "shard_hourly_volume": SHARD_HOURLY_VOLUME_SQL,
    "landing_lateness": LANDING_LATENESS_SQL,
    "state_import_shard_lists": STATE_IMPORT_SHARD_LISTS_SQL,
    "checkpoint_upsert": CHECKPOINT_UPSERT_SQL,
    "stale_checkpoints": STALE_CHECKPOINTS_SQL,
    "resume_from_checkpoint": RESUME_FROM_CHECKPOINT_SQL,
    "reshard_refresh": RESHARD_REFRESH_SQL,
    "resume_gap_after_trim": RESUME_GAP_AFTER_TRIM_SQL,
    "shard_scan": SHARD_SCAN_SQL,
    "land_and_validate_records": LAND_AND_VALIDATE_RECORDS_SQL,
    "scheme_envelope": SCHEME_ENVELOPE_SQL,
    "consume_from_positions": CONSUME_FROM_POSITIONS_SQL,
    "unresolved_age": UNRESOLVED_AGE_SQL,
    "shard_key_skew": SHARD_KEY_SKEW_SQL,
    "replay_in_key_order": REPLAY_IN_KEY_ORDER_SQL,
    "trim_landed_records": TRIM_LANDED_RECORDS_SQL,
    "append_landings": APPEND_LANDINGS_SQL,
    "land_pull_rounds": LAND_PULL_ROUNDS_SQL,
    "redeliver_lost_records": REDELIVER_LOST_RECORDS_SQL,
}
