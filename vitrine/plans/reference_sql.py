"""Reference SQL (DuckDB dialect) that states what several jobs return.

Each constant computes one job's result from views named after the tables
(``raw_events``, ``run_metrics`` ...). The test suite runs them in DuckDB and
compares them with the Spark jobs. The k-core is a recursive CTE that repeats the
user and item degree filters until a step keeps every row.
"""

from __future__ import annotations

_DISTINCT = "(SELECT DISTINCT ON (log_offset) * FROM raw_events) d"

_WEIGHTED = f"""weighted AS (
  SELECT log_offset, visitorid AS user_id, itemid AS item_id,
         CAST(CASE event WHEN 'view' THEN 1.0 WHEN 'addtocart' THEN 2.0
                         WHEN 'transaction' THEN 3.0 END AS DOUBLE) AS rating
  FROM {_DISTINCT}
  WHERE event IN ('view', 'addtocart', 'transaction'))"""


def _kcore(k: int) -> str:
    return f"""core(log_offset, user_id, item_id, rating, done) AS (
  SELECT log_offset, user_id, item_id, rating, false FROM weighted
  UNION ALL
  SELECT log_offset, user_id, item_id, rating, m = n FROM (
    SELECT *, count(*) OVER () AS m FROM (
      SELECT * FROM (
        SELECT log_offset, user_id, item_id, rating, n FROM (
          SELECT *, count(*) OVER () AS n FROM core WHERE NOT done) s0
        WHERE user_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY user_id) >= {k}) s1
      WHERE item_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY item_id) >= {k}) s2) s3),
kcore AS (SELECT log_offset, user_id, item_id, rating FROM core WHERE done)"""


_KCORE5_PREFIX = f"WITH RECURSIVE {_WEIGHTED},\n{_kcore(5)}"

_SCALED = """scaled AS (
  SELECT log_offset, user_id, item_id,
         CASE WHEN max(rating) OVER () = min(rating) OVER () THEN 0.0
              ELSE (rating - min(rating) OVER ()) / (max(rating) OVER () - min(rating) OVER ()) END AS rating
  FROM kcore)"""

_MAPS = """umap AS (SELECT row_number() OVER (ORDER BY f, user_id) - 1 AS idx, user_id AS id
          FROM (SELECT user_id, min(log_offset) AS f FROM kcore GROUP BY user_id) u),
imap AS (SELECT row_number() OVER (ORDER BY f, item_id) - 1 AS idx, item_id AS id
          FROM (SELECT item_id, min(log_offset) AS f FROM kcore GROUP BY item_id) i)"""

_STATS = """count(v) AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std,
  min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
  quantile_cont(v, 0.75) AS q75, max(v) AS max"""

_LATEST = """latest AS (
  SELECT run_id, key, arg_max(value, (step, timestamp, CASE WHEN isnan(value) THEN 1 ELSE 0 END, value)) AS value
  FROM run_metrics GROUP BY run_id, key)"""

WEIGHT_EVENTS_SQL = f"WITH {_WEIGHTED} SELECT log_offset, user_id, item_id, rating FROM weighted"

DEDUPE_RAW_EVENTS_SQL = f"""SELECT log_offset, timestamp, visitorid, event, itemid, transactionid
FROM {_DISTINCT}"""

VALIDATE_RAW_EVENTS_SQL = f"""SELECT log_offset, reason FROM (
  SELECT log_offset,
    CASE WHEN event IS NULL OR event NOT IN ('view', 'addtocart', 'transaction') THEN 'unknown_event'
         WHEN visitorid IS NULL THEN 'missing_visitor'
         WHEN itemid IS NULL THEN 'missing_item' END AS reason
  FROM {_DISTINCT}) r WHERE reason IS NOT NULL"""

EVENT_DATETIME_SQL = f"""SELECT log_offset, make_timestamp(CAST(timestamp AS BIGINT) * 1000) AS event_time,
  CAST(make_timestamp(CAST(timestamp AS BIGINT) * 1000) AS DATE) AS event_date FROM {_DISTINCT}"""

TABLE_PROFILE_SQL = """SELECT * FROM (
  SELECT 'log_offset' AS column_name, 'bigint' AS data_type, count(*) AS rows, count(log_offset) AS non_null,
         count(*) - count(log_offset) AS nulls FROM raw_events
  UNION ALL SELECT 'timestamp', 'bigint', count(*), count(timestamp), count(*) - count(timestamp) FROM raw_events
  UNION ALL SELECT 'visitorid', 'bigint', count(*), count(visitorid), count(*) - count(visitorid) FROM raw_events
  UNION ALL SELECT 'event', 'string', count(*), count(event), count(*) - count(event) FROM raw_events
  UNION ALL SELECT 'itemid', 'bigint', count(*), count(itemid), count(*) - count(itemid) FROM raw_events
  UNION ALL SELECT 'transactionid', 'bigint', count(*), count(transactionid), count(*) - count(transactionid)
  FROM raw_events) p"""

DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {_STATS} FROM (SELECT CAST({c} AS DOUBLE) AS v FROM {_DISTINCT}) x"
    for c in ["log_offset", "timestamp", "visitorid", "itemid", "transactionid"])

DAILY_EVENT_COUNTS_SQL = f"""SELECT CAST(make_timestamp(CAST(timestamp AS BIGINT) * 1000) AS DATE) AS event_date,
  count(*) AS events FROM {_DISTINCT} WHERE timestamp IS NOT NULL GROUP BY 1"""

EVENT_TYPE_SHARE_SQL = f"""SELECT event, count(*) AS events,
  round_even(100.0 * count(*) / sum(count(*)) OVER (), 2) AS percent
FROM {_DISTINCT} WHERE event IS NOT NULL GROUP BY event"""

TOP_ITEMS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY events DESC, itemid) AS INTEGER) AS rank, itemid, events
FROM (SELECT itemid, count(*) AS events FROM {_DISTINCT} WHERE itemid IS NOT NULL GROUP BY itemid) c
QUALIFY rank <= 20"""

TOP_USERS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY events DESC, visitorid) AS INTEGER) AS rank, visitorid, events
FROM (SELECT visitorid, count(*) AS events FROM {_DISTINCT} WHERE visitorid IS NOT NULL GROUP BY visitorid) c
QUALIFY rank <= 20"""

MATRIX_DENSITY_SQL = f"""SELECT count(*) AS events, count(DISTINCT visitorid) AS users, count(DISTINCT itemid) AS items,
  CASE WHEN count(DISTINCT visitorid) * count(DISTINCT itemid) > 0
       THEN count(*) / (CAST(count(DISTINCT visitorid) AS DOUBLE) * count(DISTINCT itemid)) END AS density
FROM {_DISTINCT}"""

USER_DEGREE_STATS_SQL = f"""SELECT {_STATS} FROM (
  SELECT CAST(count(*) AS DOUBLE) AS v FROM {_DISTINCT} WHERE visitorid IS NOT NULL GROUP BY visitorid) x"""

ITEM_DEGREE_STATS_SQL = f"""SELECT {_STATS} FROM (
  SELECT CAST(count(*) AS DOUBLE) AS v FROM {_DISTINCT} WHERE itemid IS NOT NULL GROUP BY itemid) x"""

WEEKLY_EVENT_TYPE_SHARE_SQL = f"""SELECT week_start, event, count(*) AS events,
  count(*) / sum(count(*)) OVER (PARTITION BY week_start) AS share FROM (
  SELECT CAST(date_trunc('week', make_timestamp(CAST(timestamp AS BIGINT) * 1000)) AS DATE) AS week_start, event
  FROM {_DISTINCT} WHERE event IN ('view', 'addtocart', 'transaction') AND timestamp IS NOT NULL) w
GROUP BY week_start, event"""

DATASET_SUMMARY_SQL = f"""WITH {_WEIGHTED}
SELECT count(*) AS interactions, count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS items,
  max(user_id) + 1 AS user_table_size, max(item_id) + 1 AS item_table_size FROM weighted"""

MINMAX_RATING_SQL = f"""WITH {_WEIGHTED}
SELECT log_offset, user_id, item_id,
  CASE WHEN max(rating) OVER () = min(rating) OVER () THEN 0.0
       ELSE (rating - min(rating) OVER ()) / (max(rating) OVER () - min(rating) OVER ()) END AS rating
FROM weighted"""

BINARIZE_RATING_SQL = f"""WITH {_WEIGHTED}
SELECT log_offset, user_id, item_id, CASE WHEN rating >= 2.5 THEN 1.0 ELSE 0.0 END AS rating FROM weighted"""

RATING_FUNNEL_SQL = f"""WITH {_WEIGHTED},
levels AS (SELECT * FROM (VALUES (1.0, 'view'), (2.0, 'addtocart'), (3.0, 'transaction')) t(rating, label))
SELECT CAST(l.rating AS DOUBLE) AS rating, l.label, count(w.log_offset) AS interactions,
  CASE WHEN (SELECT count(*) FROM weighted) > 0
       THEN 100.0 * count(w.log_offset) / (SELECT count(*) FROM weighted) END AS percent
FROM levels l LEFT JOIN weighted w ON w.rating = l.rating GROUP BY l.rating, l.label"""

MIN_DEGREE_FILTER_SQL = f"""WITH {_WEIGHTED}
SELECT log_offset, user_id, item_id, rating FROM weighted
WHERE user_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY user_id) >= 5"""

KCORE_FILTER_SQL = f"{_KCORE5_PREFIX}\nSELECT log_offset, user_id, item_id, rating FROM kcore"

KCORE_IMPACT_SQL = f"""{_KCORE5_PREFIX}
SELECT 'interactions' AS measure, (SELECT count(*) FROM weighted) AS before, (SELECT count(*) FROM kcore) AS after
UNION ALL SELECT 'users', (SELECT count(DISTINCT user_id) FROM weighted), (SELECT count(DISTINCT user_id) FROM kcore)
UNION ALL SELECT 'items', (SELECT count(DISTINCT item_id) FROM weighted), (SELECT count(DISTINCT item_id) FROM kcore)"""

KCORE_IMPACT_FINAL_SQL = f"""SELECT measure, before, after,
  CASE WHEN before > 0 THEN 100.0 * (before - after) / before END AS removed_pct FROM ({KCORE_IMPACT_SQL}) s"""

TOP_ITEMS_AFTER_KCORE_SQL = f"""{_KCORE5_PREFIX}
SELECT CAST(row_number() OVER (ORDER BY interactions DESC, item_id) AS INTEGER) AS rank, item_id, interactions
FROM (SELECT item_id, count(*) AS interactions FROM kcore GROUP BY item_id) c QUALIFY rank <= 20"""

USER_DEGREE_HISTOGRAM_SQL = f"""{_KCORE5_PREFIX},
deg AS (SELECT user_id, count(*) AS n FROM kcore GROUP BY user_id),
ext AS (SELECT CASE WHEN min(n) = max(n) THEN min(n) - 0.5 ELSE min(n) END AS lo,
               CASE WHEN min(n) = max(n) THEN max(n) + 0.5 ELSE max(n) END AS hi,
               median(n) AS med FROM deg HAVING count(*) > 0),
binned AS (SELECT least(CAST(floor((n - lo) / ((hi - lo) / 50)) AS INTEGER) + 1, 50) AS bin
           FROM deg, ext)
SELECT CAST(b.bin AS INTEGER) AS bin, lo + (b.bin - 1) * ((hi - lo) / 50) AS lower, lo + b.bin * ((hi - lo) / 50) AS upper,
  (SELECT count(*) FROM binned WHERE binned.bin = b.bin) AS users, CAST(med AS DOUBLE) AS median_degree
FROM (SELECT range AS bin FROM range(1, 51)) b, ext"""

DATA_CARD_FIGURES_SQL = f"""{_KCORE5_PREFIX}
SELECT (SELECT count(DISTINCT log_offset) FROM raw_events) AS raw_events,
  CASE WHEN (SELECT count(*) FROM weighted) > 0 THEN
    100.0 * (SELECT count(*) FROM weighted WHERE rating = 1.0) / (SELECT count(*) FROM weighted) END AS view_share_pct,
  CASE WHEN (SELECT count(*) FROM weighted) > 0 THEN
    100.0 * ((SELECT count(*) FROM weighted) - (SELECT count(*) FROM kcore)) / (SELECT count(*) FROM weighted)
  END AS removed_pct,
  (SELECT count(*) FROM kcore) AS interactions, (SELECT count(DISTINCT user_id) FROM kcore) AS users,
  (SELECT count(DISTINCT item_id) FROM kcore) AS items"""

ID_DICTIONARY_SQL = f"""{_KCORE5_PREFIX},
{_MAPS}
SELECT 'user' AS side, idx, id FROM umap UNION ALL SELECT 'item', idx, id FROM imap"""

REINDEX_IDS_SQL = f"""{_KCORE5_PREFIX},
{_MAPS}
SELECT k.log_offset, u.idx AS user_id, i.idx AS item_id, k.rating
FROM kcore k JOIN umap u ON u.id = k.user_id JOIN imap i ON i.id = k.item_id"""

DECODE_IDS_SQL = KCORE_FILTER_SQL

PREPROCESS_INTERACTIONS_SQL = f"""{_KCORE5_PREFIX},
{_SCALED},
{_MAPS}
SELECT s.log_offset, u.idx AS user_idx, i.idx AS item_idx, s.rating, s.user_id, s.item_id
FROM scaled s JOIN umap u ON u.id = s.user_id JOIN imap i ON i.id = s.item_id"""

BUILD_FEATURE_TABLE_SQL = f"""{_KCORE5_PREFIX},
{_SCALED},
{_MAPS}
SELECT s.log_offset, u.idx AS user_idx, i.idx AS item_idx, s.rating
FROM scaled s JOIN umap u ON u.id = s.user_id JOIN imap i ON i.id = s.item_id"""

MEAN_BASELINE_SQL = f"""{_KCORE5_PREFIX},
{_SCALED}
SELECT log_offset, user_id, item_id, coalesce(avg(rating) OVER (), 0.0) AS prediction FROM scaled"""

ERROR_METRICS_SQL = f"""{_KCORE5_PREFIX},
{_SCALED},
pred AS (SELECT rating AS t, avg(rating) OVER () AS p FROM scaled)
SELECT count(*) AS rows, sqrt(avg((t - p) * (t - p))) AS rmse, avg(abs(t - p)) AS mae FROM pred"""

# At the default of 20,000 users a table with fewer users is returned whole.
SAMPLE_USERS_SQL = f"""{KCORE_FILTER_SQL}
WHERE (SELECT count(DISTINCT user_id) FROM kcore) <= 20000"""

PREPARE_CLEAN_INTERACTIONS_SQL = SAMPLE_USERS_SQL

WRITE_STAGE_TABLES_SQL = WEIGHT_EVENTS_SQL

RESUME_KCORE_AFTER_STOP_SQL = KCORE_FILTER_SQL

LATEST_RUN_METRICS_SQL = """SELECT run_id, key, l.value, l.step, l.timestamp FROM (
  SELECT run_id, key, arg_max({'value': value, 'step': step, 'timestamp': timestamp},
                              (step, timestamp, CASE WHEN isnan(value) THEN 1 ELSE 0 END, value)) AS l
  FROM run_metrics GROUP BY run_id, key) s"""

METRICS_RECORD_SQL = f"""WITH {_LATEST}
SELECT run_id,
  max(value) FILTER (WHERE key = 'neural_rmse') AS neural_rmse,
  max(value) FILTER (WHERE key = 'neural_mae') AS neural_mae,
  max(value) FILTER (WHERE key = 'neural_precision_at_k') AS neural_precision_at_k,
  max(value) FILTER (WHERE key = 'neural_recall_at_k') AS neural_recall_at_k,
  max(value) FILTER (WHERE key = 'baseline_rmse') AS baseline_rmse,
  max(value) FILTER (WHERE key = 'baseline_mae') AS baseline_mae,
  max(value) FILTER (WHERE key = 'baseline_precision_at_k') AS baseline_precision_at_k,
  max(value) FILTER (WHERE key = 'baseline_recall_at_k') AS baseline_recall_at_k
FROM latest WHERE key IN ('neural_rmse', 'neural_mae', 'neural_precision_at_k', 'neural_recall_at_k',
  'baseline_rmse', 'baseline_mae', 'baseline_precision_at_k', 'baseline_recall_at_k')
GROUP BY run_id"""

BEST_RUN_PER_EXPERIMENT_SQL = f"""WITH {_LATEST},
cands AS (SELECT r.experiment_name, r.run_id, r.start_time, l.value
          FROM experiment_runs r JOIN latest l ON l.run_id = r.run_id AND l.key = 'neural_rmse'
          WHERE r.lifecycle_stage = 'active' AND NOT isnan(l.value))
SELECT experiment_name, arg_min(run_id, (value, start_time, run_id)) AS run_id, min(value) AS neural_rmse,
  count(*) AS runs FROM cands GROUP BY experiment_name"""

COMPARE_RUNS_SQL = f"""WITH {_LATEST},
p AS (SELECT run_id,
        TRY_CAST(trim(max(value) FILTER (WHERE key = 'embedding_dim')) AS BIGINT) AS embedding_dim,
        TRY_CAST(trim(max(value) FILTER (WHERE key = 'learning_rate')) AS DOUBLE) AS learning_rate,
        TRY_CAST(trim(max(value) FILTER (WHERE key = 'epochs')) AS BIGINT) AS epochs
      FROM run_params GROUP BY run_id),
j AS (SELECT v.name, v.version, v.run_id, p.embedding_dim, p.learning_rate, p.epochs, l.value AS neural_rmse
      FROM model_versions v LEFT JOIN p ON p.run_id = v.run_id
      LEFT JOIN latest l ON l.run_id = v.run_id AND l.key = 'neural_rmse')
SELECT *, CASE WHEN neural_rmse IS NOT NULL AND NOT isnan(neural_rmse) THEN CAST(row_number() OVER (
  PARTITION BY name, neural_rmse IS NOT NULL AND NOT isnan(neural_rmse) ORDER BY neural_rmse, version) AS INTEGER)
  END AS rmse_rank FROM j"""

PROMOTE_BEST_VERSION_SQL = f"""WITH {_LATEST},
win AS (SELECT v.name, arg_min(v.version, (l.value, v.version)) AS version
        FROM model_versions v JOIN latest l ON l.run_id = v.run_id AND l.key = 'neural_rmse'
        WHERE NOT isnan(l.value) GROUP BY v.name)
SELECT a.name, a.alias, a.version FROM model_aliases a
WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.name = a.name AND a.alias = 'production')
UNION ALL SELECT name, 'production', version FROM win"""

REGISTER_MODEL_VERSION_SQL = """WITH c AS (
  SELECT r.run_id, r.end_time FROM experiment_runs r
  WHERE r.status = 'FINISHED'
    AND r.run_id IN (SELECT run_id FROM run_metrics WHERE key = 'best_epoch')
    AND r.run_id NOT IN (SELECT run_id FROM model_versions WHERE run_id IS NOT NULL))
SELECT 'recsys-neural' AS name,
  coalesce((SELECT max(version) FROM model_versions WHERE name = 'recsys-neural'), 0)
    + row_number() OVER (ORDER BY end_time NULLS LAST, run_id) AS version,
  run_id, 'READY' AS status FROM c"""

STREAM_INGEST_INTERACTIONS_SQL = f"""SELECT log_offset, visitorid AS user_id, itemid AS item_id,
  CAST(CASE event WHEN 'view' THEN 1.0 WHEN 'addtocart' THEN 2.0 WHEN 'transaction' THEN 3.0 END AS DOUBLE) AS rating,
  timestamp AS event_ms
FROM {_DISTINCT} WHERE event IN ('view', 'addtocart', 'transaction')"""

STREAM_DAILY_EVENT_COUNTS_SQL = f"""SELECT CAST(make_timestamp(CAST(timestamp AS BIGINT) * 1000) AS DATE) AS event_date,
  event, count(*) AS events
FROM {_DISTINCT} WHERE event IN ('view', 'addtocart', 'transaction') AND timestamp IS NOT NULL GROUP BY 1, 2"""

STREAM_VISITOR_DEGREE_UPSERT_SQL = f"""SELECT visitorid, count(*) AS interactions,
  sum(CASE event WHEN 'view' THEN 1.0 WHEN 'addtocart' THEN 2.0 ELSE 3.0 END) AS rating_sum,
  max(timestamp) AS last_event_ms
FROM {_DISTINCT} WHERE event IN ('view', 'addtocart', 'transaction') AND visitorid IS NOT NULL GROUP BY visitorid"""

WEEKLY_COLD_START_SQL = """
WITH production AS (
    SELECT version FROM model_aliases WHERE name = 'recsys-neural' AND alias = 'production'
), users AS (
    SELECT visitorid FROM model_user_vectors WHERE name = 'recsys-neural' AND version IN (SELECT version FROM production)
), items AS (
    SELECT itemid FROM model_item_vectors WHERE name = 'recsys-neural' AND version IN (SELECT version FROM production)
), events AS (
    SELECT DISTINCT log_offset, timestamp, visitorid, itemid,
           visitorid NOT IN (SELECT visitorid FROM users) AS new_user, itemid NOT IN (SELECT itemid FROM items) AS new_item
    FROM raw_events
    WHERE event IN ('view', 'addtocart', 'transaction')
      AND timestamp IS NOT NULL AND visitorid IS NOT NULL AND itemid IS NOT NULL
)
SELECT CAST(date_trunc('week', epoch_ms(timestamp)) AS DATE) AS week_start, count(*) AS interactions,
       count(DISTINCT visitorid) FILTER (new_user) AS new_users, count(DISTINCT itemid) FILTER (new_item) AS new_items,
       avg(CAST(new_user OR new_item AS DOUBLE)) AS unscorable_share
FROM events GROUP BY week_start
"""

# Known events with a time, a visitor and an item, each once.
_WHOLE_EVENTS = """whole AS (SELECT DISTINCT log_offset, timestamp, visitorid, event, itemid FROM raw_events
    WHERE event IN ('view', 'addtocart', 'transaction') AND timestamp IS NOT NULL AND visitorid IS NOT NULL AND itemid IS NOT NULL)"""

PATH_FUNNEL_SQL = f"""
WITH {_WHOLE_EVENTS},
carted AS (SELECT DISTINCT c.* FROM whole v JOIN whole c USING (visitorid, itemid)
    WHERE v.event = 'view' AND c.event = 'addtocart' AND (c.timestamp, c.log_offset) > (v.timestamp, v.log_offset)),
bought AS (SELECT DISTINCT b.visitorid, b.itemid FROM carted c JOIN whole b USING (visitorid, itemid)
    WHERE b.event = 'transaction' AND (b.timestamp, b.log_offset) > (c.timestamp, c.log_offset)),
reached AS (SELECT 1 AS step, 'view' AS event, visitorid, itemid FROM whole WHERE event = 'view' UNION
    SELECT 2, 'addtocart', visitorid, itemid FROM carted UNION SELECT 3, 'transaction', visitorid, itemid FROM bought),
steps AS (SELECT * FROM (VALUES (1, 'view'), (2, 'addtocart'), (3, 'transaction')) t(step, event)),
counts AS (SELECT step, s.event, count(itemid) AS pairs, count(DISTINCT visitorid) AS visitors
    FROM steps s LEFT JOIN reached r USING (step) GROUP BY ALL)
SELECT step, event, pairs, visitors, pairs::DOUBLE / nullif(lag(pairs) OVER (ORDER BY step), 0) AS conversion FROM counts
"""

NEXT_ITEMS_SQL = f"""
WITH {_WHOLE_EVENTS},
moves AS (SELECT itemid, lead(itemid) OVER (PARTITION BY visitorid ORDER BY timestamp, log_offset) AS next_itemid FROM whole),
counts AS (SELECT itemid, next_itemid, count(*) AS moves FROM moves WHERE itemid <> next_itemid GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY itemid ORDER BY moves DESC, next_itemid) AS rank FROM counts)
SELECT itemid, rank, next_itemid, moves FROM ranked WHERE rank <= 10
"""

STREAM_VISITOR_SESSIONS_SQL = """
WITH distinct_events AS (
  SELECT DISTINCT log_offset, visitorid, "timestamp" AS ms, event FROM raw_events
  WHERE visitorid IS NOT NULL AND "timestamp" IS NOT NULL
), paused AS (
  SELECT *, coalesce(ms - lag(ms) OVER (PARTITION BY visitorid ORDER BY ms, log_offset) > 1800000, true) AS begins
  FROM distinct_events
), numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY visitorid ORDER BY ms, log_offset) AS session FROM paused
)
SELECT visitorid, min(ms) AS start_ms, max(ms) AS end_ms, count(*) AS events,
       count(*) FILTER (event = 'transaction') AS transactions
FROM numbered GROUP BY visitorid, session
"""
