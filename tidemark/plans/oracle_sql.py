"""DuckDB SQL stating what jobs return, used to test them.

Each constant is a complete query over the input tables, registered as
views under their names (``change_messages``, ``trip_messages``, ...).
They are written independently of the Spark jobs: row-number windows
instead of pre-aggregation, DuckDB's JSON functions instead of Spark's.
Shared common table expressions are spelled out once below and composed
into each statement.
"""

from __future__ import annotations

# Applicable change records: one row per log coordinate, parsed envelope,
# record id, and the first failed rule (NULL when the record applies).
_CHANGE_CTES = r"""
change_log AS (
    SELECT topic, "partition", "offset", "timestamp", value
    FROM change_messages
    QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "timestamp") = 1
),
change_env AS (
    SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS ts, value IS NULL AS tombstone,
           CASE WHEN value IS NOT NULL THEN decode(value) END AS v,
           CASE WHEN value IS NOT NULL AND json_valid(decode(value)) THEN decode(value)::JSON END AS j
    FROM change_log
),
change_fields AS (
    SELECT *,
           COALESCE(json_type(j, '$.payload') = 'OBJECT', false) AS payload_ok,
           json_extract_string(j, '$.payload.op') AS op,
           TRY_CAST(json_extract_string(j, '$.payload.ts_ms') AS BIGINT) AS ts_ms,
           TRY_CAST(json_extract_string(j, '$.payload.source.lsn') AS BIGINT) AS lsn,
           CASE WHEN json_type(j, '$.payload.after') = 'OBJECT' THEN json_extract(j, '$.payload.after') END AS after_img,
           CASE WHEN json_type(j, '$.payload.before') = 'OBJECT' THEN json_extract(j, '$.payload.before') END AS before_img
    FROM change_env
),
change_rows AS (
    SELECT *,
           COALESCE(TRY_CAST(json_extract_string(after_img, '$.id') AS BIGINT),
                    TRY_CAST(json_extract_string(before_img, '$.id') AS BIGINT)) AS id
    FROM change_fields
),
change_checked AS (
    SELECT *,
           CASE WHEN tombstone THEN NULL
                WHEN NOT payload_ok THEN 'malformed'
                WHEN op IS NULL OR op NOT IN ('c', 'u', 'd', 'r') THEN 'unknown_op'
                WHEN id IS NULL THEN 'missing_id' END AS reason
    FROM change_rows
),
applicable AS (
    SELECT * FROM change_checked WHERE NOT tombstone AND reason IS NULL
),
winners AS (
    SELECT * FROM applicable
    QUALIFY row_number() OVER (PARTITION BY topic, id
                               ORDER BY ts_ms DESC NULLS LAST, lsn DESC NULLS LAST, "offset" DESC, "partition" DESC) = 1
)"""

_CUSTOMER_SILVER_CTE = r"""
customer_silver AS (
    SELECT id,
           json_extract_string(after_img, '$.name') AS name,
           json_extract_string(after_img, '$.email') AS email,
           json_extract_string(after_img, '$.country') AS country,
           json_extract_string(after_img, '$.created_at') AS created_at,
           json_extract_string(after_img, '$.phone') AS phone
    FROM winners WHERE topic = 'appsrv.public.customers' AND op <> 'd'
)"""

_DRIVER_SILVER_CTE = r"""
driver_silver AS (
    SELECT id,
           json_extract_string(after_img, '$.name') AS name,
           json_extract_string(after_img, '$.license_number') AS license_number,
           TRY_CAST(json_extract_string(after_img, '$.rating') AS DOUBLE) AS rating,
           json_extract_string(after_img, '$.city') AS city,
           CASE WHEN json_type(after_img, '$.active') = 'BOOLEAN'
                THEN json_extract_string(after_img, '$.active') = 'true' END AS active,
           json_extract_string(after_img, '$.created_at') AS created_at,
           json_extract_string(after_img, '$.phone') AS phone
    FROM winners WHERE topic = 'appsrv.public.drivers' AND op <> 'd'
)"""

# Typed trip candidates: one per log coordinate, NaN read as NULL, INT by
# truncation, times with one fixed pattern, and the first failed rule.
_TRIP_CTES = r"""
trip_log AS (
    SELECT "partition", "offset", "timestamp", value
    FROM trip_messages
    QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "timestamp") = 1
),
trip_text AS (
    SELECT "partition", "offset", timezone('UTC', "timestamp") AS ts, decode(value) AS value_text,
           regexp_replace(decode(value), ':\s*-?NaN', ': null', 'g') AS vn
    FROM trip_log
),
trip_json AS (
    SELECT *, CASE WHEN json_valid(vn) AND json_type(vn::JSON) = 'OBJECT' THEN vn::JSON END AS j
    FROM trip_text
),
trip_typed AS (
    SELECT "partition" AS kafka_partition, "offset" AS kafka_offset, ts AS kafka_timestamp, value_text,
           j IS NULL AS malformed,
           CAST(trunc(TRY_CAST(json_extract_string(j, '$.VendorID') AS DOUBLE)) AS INTEGER) AS vendor_id,
           try_strptime(json_extract_string(j, '$.tpep_pickup_datetime'), '%Y-%m-%dT%H:%M:%S') AS pickup_datetime,
           try_strptime(json_extract_string(j, '$.tpep_dropoff_datetime'), '%Y-%m-%dT%H:%M:%S') AS dropoff_datetime,
           CAST(trunc(TRY_CAST(json_extract_string(j, '$.passenger_count') AS DOUBLE)) AS INTEGER) AS passenger_count,
           TRY_CAST(json_extract_string(j, '$.trip_distance') AS DOUBLE) AS trip_distance,
           CAST(trunc(TRY_CAST(json_extract_string(j, '$.RatecodeID') AS DOUBLE)) AS INTEGER) AS ratecode_id,
           json_extract_string(j, '$.store_and_fwd_flag') AS store_and_fwd_flag,
           CAST(trunc(TRY_CAST(json_extract_string(j, '$.PULocationID') AS DOUBLE)) AS INTEGER) AS pu_location_id,
           CAST(trunc(TRY_CAST(json_extract_string(j, '$.DOLocationID') AS DOUBLE)) AS INTEGER) AS do_location_id,
           CAST(trunc(TRY_CAST(json_extract_string(j, '$.payment_type') AS DOUBLE)) AS INTEGER) AS payment_type,
           TRY_CAST(json_extract_string(j, '$.fare_amount') AS DOUBLE) AS fare_amount,
           TRY_CAST(json_extract_string(j, '$.extra') AS DOUBLE) AS extra,
           TRY_CAST(json_extract_string(j, '$.mta_tax') AS DOUBLE) AS mta_tax,
           TRY_CAST(json_extract_string(j, '$.tip_amount') AS DOUBLE) AS tip_amount,
           TRY_CAST(json_extract_string(j, '$.tolls_amount') AS DOUBLE) AS tolls_amount,
           TRY_CAST(json_extract_string(j, '$.total_amount') AS DOUBLE) AS total_amount,
           TRY_CAST(json_extract_string(j, '$.congestion_surcharge') AS DOUBLE) AS congestion_surcharge,
           TRY_CAST(json_extract_string(j, '$.airport_fee') AS DOUBLE) AS airport_fee,
           TRY_CAST(json_extract_string(j, '$.cbd_congestion_fee') AS DOUBLE) AS cbd_congestion_fee
    FROM trip_json
),
trip_checked AS (
    SELECT *,
           CASE WHEN malformed THEN 'malformed'
                WHEN pickup_datetime IS NULL THEN 'pickup_time'
                WHEN dropoff_datetime IS NULL THEN 'dropoff_time'
                WHEN fare_amount IS NULL OR fare_amount < 0 THEN 'fare'
                WHEN trip_distance IS NULL OR trip_distance <= 0 THEN 'distance'
                WHEN passenger_count IS NULL OR passenger_count < 1 OR passenger_count > 8 THEN 'passengers'
           END AS reason
    FROM trip_typed
),
trip_clean AS (
    SELECT * FROM trip_checked WHERE reason IS NULL
),
trip_kept AS (
    SELECT * FROM trip_clean
    QUALIFY row_number() OVER (PARTITION BY vendor_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id
                               ORDER BY kafka_partition ASC, kafka_offset DESC) = 1
),
trip_silver AS (
    SELECT t.vendor_id, t.pickup_datetime, t.dropoff_datetime, t.passenger_count, t.trip_distance, t.ratecode_id,
           t.store_and_fwd_flag, t.pu_location_id, t.do_location_id, t.payment_type, t.fare_amount, t.extra,
           t.mta_tax, t.tip_amount, t.tolls_amount, t.total_amount, t.congestion_surcharge, t.airport_fee,
           t.cbd_congestion_fee, zp."Zone" AS pickup_zone, zd."Zone" AS dropoff_zone,
           t.kafka_partition, t.kafka_offset, t.kafka_timestamp
    FROM trip_kept t
    LEFT JOIN zones zp ON zp."LocationID" = t.pu_location_id
    LEFT JOIN zones zd ON zd."LocationID" = t.do_location_id
),
trip_gold AS (
    SELECT date_trunc('hour', pickup_datetime) AS pickup_hour, pickup_zone,
           CAST(count(*) AS BIGINT) AS trip_count, avg(fare_amount) AS avg_fare,
           avg(trip_distance) AS avg_distance, sum(total_amount) AS total_revenue
    FROM trip_silver GROUP BY ALL
)"""

_HEALTH_ALERTS_SELECT = r"""
SELECT *,
       CASE WHEN silver_pg_delta <> 0 THEN 'DATA DRIFT' END AS drift_alert,
       CASE WHEN COALESCE(events_c, 0) + COALESCE(events_u, 0) + COALESCE(events_d, 0) + COALESCE(events_r, 0) = 0
            THEN 'SOURCE DOWN' END AS silence_alert,
       CASE WHEN processing_lag_seconds > 300 THEN 'HIGH LAG' END AS lag_alert
FROM (SELECT timezone('UTC', run_timestamp) AS run_timestamp, * EXCLUDE (run_timestamp) FROM health_runs)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


CDC_REJECTS = _with(_CHANGE_CTES) + r"""
SELECT topic AS kafka_topic, "partition" AS kafka_partition, "offset" AS kafka_offset, reason, v AS value_json
FROM change_checked WHERE reason IS NOT NULL"""

CUSTOMER_SILVER_COLUMNS = _with(_CHANGE_CTES, _CUSTOMER_SILVER_CTE) + "SELECT * FROM customer_silver"

DRIVER_SILVER_COLUMNS = _with(_CHANGE_CTES, _DRIVER_SILVER_CTE) + "SELECT * FROM driver_silver"

CUSTOMERS_BY_COUNTRY = _with(_CHANGE_CTES, _CUSTOMER_SILVER_CTE) + r"""
SELECT country, CAST(count(*) AS BIGINT) AS customers FROM customer_silver GROUP BY country"""

DRIVERS_BY_CITY = _with(_CHANGE_CTES, _DRIVER_SILVER_CTE) + r"""
SELECT city, CAST(count(*) AS BIGINT) AS drivers, CAST(count(*) FILTER (WHERE active) AS BIGINT) AS active_drivers,
       avg(rating) AS avg_rating
FROM driver_silver GROUP BY city"""

KEY_CHANGE_FREQUENCY = _with(_CHANGE_CTES) + r"""
, per_id AS (SELECT topic, id, CAST(count(*) AS BIGINT) AS changes FROM applicable GROUP BY topic, id)
SELECT topic, id, changes, changes / sum(changes) OVER (PARTITION BY topic) AS share
FROM per_id
QUALIFY row_number() OVER (PARTITION BY topic ORDER BY changes DESC, id ASC) <= 20"""

IMAGE_KEY_TIMELINE = _with(_CHANGE_CTES) + r"""
, keyed AS (SELECT topic, ts_ms, unnest(json_keys(after_img)) AS json_key
            FROM applicable WHERE op IN ('c', 'u', 'r') AND after_img IS NOT NULL)
SELECT topic, json_key, make_timestamp(min(ts_ms) * 1000) AS first_seen, make_timestamp(max(ts_ms) * 1000) AS last_seen,
       CAST(count(*) AS BIGINT) AS images
FROM keyed GROUP BY topic, json_key"""

DISCOVER_NEW_COLUMNS = _with(_CHANGE_CTES) + r"""
, keyed AS (SELECT topic, unnest(json_keys(after_img)) AS json_key
            FROM winners WHERE op IN ('c', 'u', 'r') AND after_img IS NOT NULL),
base AS (
    SELECT 'appsrv.public.customers' AS topic, unnest(['id', 'name', 'email', 'country', 'created_at']) AS col
    UNION ALL
    SELECT 'appsrv.public.drivers', unnest(['id', 'name', 'license_number', 'rating', 'city', 'active', 'created_at'])
)
SELECT k.topic, k.json_key, regexp_full_match(k.json_key, '[A-Za-z_][A-Za-z0-9_]*') AS safe,
       EXISTS (SELECT 1 FROM base b WHERE b.topic = k.topic AND lower(b.col) = lower(k.json_key)) AS clash,
       CAST(count(*) AS BIGINT) AS images
FROM keyed k
WHERE NOT EXISTS (SELECT 1 FROM base b WHERE b.topic = k.topic AND b.col = k.json_key)
GROUP BY k.topic, k.json_key"""

CAPTURE_DELAY_HOURLY = _with(_CHANGE_CTES) + r"""
, d AS (SELECT topic, date_trunc('hour', make_timestamp(ts_ms * 1000)) AS hour,
               epoch_ms(ts) - ts_ms AS delay_ms FROM applicable)
SELECT topic, hour, CAST(count(*) AS BIGINT) AS records, avg(delay_ms) AS avg_delay_ms,
       CAST(max(delay_ms) AS BIGINT) AS max_delay_ms, CAST(count(*) FILTER (WHERE delay_ms < 0) AS BIGINT) AS negative_delays
FROM d GROUP BY topic, hour"""

OUT_OF_ORDER_CHANGES = _with(_CHANGE_CTES) + r"""
, ordered AS (
    SELECT topic, id, ts_ms,
           max(ts_ms) OVER (PARTITION BY topic, id ORDER BY "offset", "partition"
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM applicable
), flagged AS (SELECT topic, id, COALESCE(ts_ms < prior_max, false) AS ooo FROM ordered)
SELECT topic, CAST(count(*) FILTER (WHERE ooo) AS BIGINT) AS out_of_order_records,
       CAST(count(DISTINCT id) FILTER (WHERE ooo) AS BIGINT) AS ids_affected,
       CAST(count(*) AS BIGINT) AS records
FROM flagged GROUP BY topic"""

CUSTOMER_CHANGE_TIMELINE = _with(_CHANGE_CTES) + r"""
, v AS (
    SELECT id, op, ts_ms, after_img,
           row_number() OVER w AS version,
           lead(ts_ms) OVER w AS next_ts, lead("offset") OVER w AS next_offset
    FROM applicable WHERE topic = 'appsrv.public.customers'
    WINDOW w AS (PARTITION BY id ORDER BY ts_ms NULLS FIRST, lsn NULLS FIRST, "offset", "partition")
)
SELECT id, CAST(version AS BIGINT) AS version, op, make_timestamp(ts_ms * 1000) AS valid_from,
       CASE WHEN next_offset IS NOT NULL THEN make_timestamp(next_ts * 1000) END AS valid_to,
       CASE WHEN op <> 'd' THEN json_extract_string(after_img, '$.name') END AS name,
       CASE WHEN op <> 'd' THEN json_extract_string(after_img, '$.email') END AS email,
       CASE WHEN op <> 'd' THEN json_extract_string(after_img, '$.country') END AS country,
       next_offset IS NULL AND op <> 'd' AS is_current
FROM v"""

DRIVER_CHANGE_TIMELINE = _with(_CHANGE_CTES) + r"""
, v AS (
    SELECT id, op, ts_ms, after_img,
           row_number() OVER w AS version,
           lead(ts_ms) OVER w AS next_ts, lead("offset") OVER w AS next_offset
    FROM applicable WHERE topic = 'appsrv.public.drivers'
    WINDOW w AS (PARTITION BY id ORDER BY ts_ms NULLS FIRST, lsn NULLS FIRST, "offset", "partition")
)
SELECT id, CAST(version AS BIGINT) AS version, op, make_timestamp(ts_ms * 1000) AS valid_from,
       CASE WHEN next_offset IS NOT NULL THEN make_timestamp(next_ts * 1000) END AS valid_to,
       CASE WHEN op <> 'd' THEN TRY_CAST(json_extract_string(after_img, '$.rating') AS DOUBLE) END AS rating,
       CASE WHEN op <> 'd' THEN json_extract_string(after_img, '$.city') END AS city,
       CASE WHEN op <> 'd' AND json_type(after_img, '$.active') = 'BOOLEAN'
            THEN json_extract_string(after_img, '$.active') = 'true' END AS active,
       next_offset IS NULL AND op <> 'd' AS is_current
FROM v"""

LATEST_CHANGE_RECORDS = _with(_CHANGE_CTES) + r"""
, bronze AS (SELECT * FROM change_checked WHERE NOT tombstone)
SELECT topic AS kafka_topic, "partition" AS kafka_partition, "offset" AS kafka_offset, op, ts_ms,
       CASE WHEN after_img IS NOT NULL THEN substr(regexp_extract(v, '"after"\s*:\s*(\{[^{}]*\})', 1), 1, 80) END AS excerpt
FROM bronze
QUALIFY row_number() OVER (PARTITION BY topic ORDER BY "offset" DESC, "partition" DESC) = 1"""

CHANGE_HISTORY_HOURLY = _with(_CHANGE_CTES) + r"""
SELECT topic, date_trunc('hour', ts) AS hour,
       CAST(count(*) FILTER (WHERE NOT tombstone AND reason IS NULL AND op IN ('c', 'u', 'r')) AS BIGINT) AS upserts,
       CAST(count(*) FILTER (WHERE NOT tombstone AND reason IS NULL AND op = 'd') AS BIGINT) AS deletes,
       CAST(count(*) FILTER (WHERE tombstone) AS BIGINT) AS tombstones,
       CAST(count(*) FILTER (WHERE NOT tombstone AND reason IS NOT NULL) AS BIGINT) AS rejected
FROM change_checked GROUP BY topic, hour"""

CHANGED_CUSTOMERS_DAILY = _with(_CHANGE_CTES) + r"""
SELECT CAST(make_timestamp(ts_ms * 1000) AS DATE) AS change_date, CAST(count(DISTINCT id) AS DOUBLE) AS changed_customers,
       CAST(count(*) AS BIGINT) AS records
FROM applicable WHERE topic = 'appsrv.public.customers' GROUP BY change_date"""

_COUNTS_CTES = r"""
counts AS (
    SELECT (SELECT count(*) FROM change_checked WHERE NOT tombstone) AS bronze_row_count,
           (SELECT count(*) FROM customer_silver) + (SELECT count(*) FROM driver_silver) AS silver_row_count,
           (SELECT count(*) FROM src_customers) + (SELECT count(*) FROM src_drivers) AS source_row_count
)"""

LAYER_DELTAS = _with(_CHANGE_CTES, _CUSTOMER_SILVER_CTE, _DRIVER_SILVER_CTE, _COUNTS_CTES) + r"""
SELECT CAST(bronze_row_count AS BIGINT) AS bronze_row_count, CAST(silver_row_count AS BIGINT) AS silver_row_count,
       CAST(source_row_count AS BIGINT) AS source_row_count,
       CAST(bronze_row_count - silver_row_count AS BIGINT) AS bronze_silver_delta,
       CAST(silver_row_count - source_row_count AS BIGINT) AS silver_pg_delta
FROM counts"""

DRIFT_BY_TABLE = _with(_CHANGE_CTES, _CUSTOMER_SILVER_CTE, _DRIVER_SILVER_CTE) + r"""
, t AS (
    SELECT 'customers' AS source_table, (SELECT count(*) FROM customer_silver) AS silver_rows,
           (SELECT count(*) FROM src_customers) AS source_rows
    UNION ALL
    SELECT 'drivers', (SELECT count(*) FROM driver_silver), (SELECT count(*) FROM src_drivers)
)
SELECT source_table, CAST(silver_rows AS BIGINT) AS silver_rows, CAST(source_rows AS BIGINT) AS source_rows,
       CAST(silver_rows - source_rows AS BIGINT) AS delta, silver_rows = source_rows AS in_sync
FROM t"""

PROCESSING_LAG = _with(_CHANGE_CTES) + r"""
SELECT max(ts_ms) AS newest_ts_ms,
       CAST((CAST(epoch(TIMESTAMP '2026-03-30 00:00:00') AS BIGINT) * 1000 - max(ts_ms)) / 1000.0 AS DOUBLE)
           AS processing_lag_seconds
FROM change_checked WHERE NOT tombstone"""

_CUTOFF_CTE = r"""
cutoff AS (
    SELECT CAST(floor(epoch(max(timezone('UTC', run_timestamp)))) AS BIGINT) * 1000 AS cutoff_ms FROM health_runs
),
events AS (
    SELECT c.* FROM change_checked c, cutoff
    WHERE NOT c.tombstone AND (cutoff.cutoff_ms IS NULL OR c.ts_ms > cutoff.cutoff_ms)
)"""

EVENTS_SINCE_LAST_RUN = _with(_CHANGE_CTES, _CUTOFF_CTE) + r"""
SELECT CAST(count(*) FILTER (WHERE op = 'c') AS BIGINT) AS events_c,
       CAST(count(*) FILTER (WHERE op = 'u') AS BIGINT) AS events_u,
       CAST(count(*) FILTER (WHERE op = 'd') AS BIGINT) AS events_d,
       CAST(count(*) FILTER (WHERE op = 'r') AS BIGINT) AS events_r,
       CAST(count(*) FILTER (WHERE topic = 'appsrv.public.customers' AND op = 'c') AS BIGINT) AS new_customers,
       CAST(count(*) FILTER (WHERE topic = 'appsrv.public.customers' AND op = 'u') AS BIGINT) AS updated_customers,
       CAST(count(*) FILTER (WHERE topic = 'appsrv.public.customers' AND op = 'd') AS BIGINT) AS deleted_customers
FROM events"""

HEALTH_RUN = _with(_CHANGE_CTES, _CUSTOMER_SILVER_CTE, _DRIVER_SILVER_CTE, _COUNTS_CTES, _CUTOFF_CTE) + r"""
SELECT TIMESTAMP '2026-03-30 00:00:00' AS run_timestamp,
       CAST((SELECT count(*) FILTER (WHERE op = 'c') FROM events) AS BIGINT) AS events_c,
       CAST((SELECT count(*) FILTER (WHERE op = 'u') FROM events) AS BIGINT) AS events_u,
       CAST((SELECT count(*) FILTER (WHERE op = 'd') FROM events) AS BIGINT) AS events_d,
       CAST((SELECT count(*) FILTER (WHERE op = 'r') FROM events) AS BIGINT) AS events_r,
       CAST(bronze_row_count AS BIGINT) AS bronze_row_count, CAST(silver_row_count AS BIGINT) AS silver_row_count,
       CAST(bronze_row_count - silver_row_count AS BIGINT) AS bronze_silver_delta,
       CAST(silver_row_count - source_row_count AS BIGINT) AS silver_pg_delta,
       CAST((SELECT count(*) FILTER (WHERE topic = 'appsrv.public.customers' AND op = 'c') FROM events) AS BIGINT) AS new_customers,
       CAST((SELECT count(*) FILTER (WHERE topic = 'appsrv.public.customers' AND op = 'u') FROM events) AS BIGINT) AS updated_customers,
       CAST((SELECT count(*) FILTER (WHERE topic = 'appsrv.public.customers' AND op = 'd') FROM events) AS BIGINT) AS deleted_customers,
       CAST((CAST(epoch(TIMESTAMP '2026-03-30 00:00:00') AS BIGINT) * 1000
             - (SELECT max(ts_ms) FROM change_checked WHERE NOT tombstone)) / 1000.0 AS DOUBLE) AS processing_lag_seconds
FROM counts"""

VALIDATE_MIRROR = _with(_CHANGE_CTES, _CUSTOMER_SILVER_CTE, _DRIVER_SILVER_CTE, _COUNTS_CTES) + r"""
SELECT TIMESTAMP '2026-03-30 00:00:00' AS run_timestamp, CAST(silver_row_count - source_row_count AS BIGINT) AS silver_pg_delta,
       silver_row_count = source_row_count AS passed
FROM counts"""

RECONCILE_CUSTOMERS = _with(_CHANGE_CTES, _CUSTOMER_SILVER_CTE) + r"""
, joined AS (
    SELECT s.id AS sid, r.id AS rid,
           list_sort(list_filter([
               CASE WHEN s.name IS DISTINCT FROM r.name THEN 'name' END,
               CASE WHEN s.email IS DISTINCT FROM r.email THEN 'email' END,
               CASE WHEN s.country IS DISTINCT FROM r.country THEN 'country' END,
               CASE WHEN s.phone IS DISTINCT FROM r.phone THEN 'phone' END,
               CASE WHEN TRY_CAST(s.created_at AS BIGINT) IS DISTINCT FROM epoch_us(r.created_at) THEN 'created_at' END
           ], lambda x: x IS NOT NULL)) AS diffs
    FROM customer_silver s FULL OUTER JOIN src_customers r ON s.id = r.id
)
SELECT COALESCE(sid, rid) AS id,
       CASE WHEN sid IS NULL THEN 'missing' WHEN rid IS NULL THEN 'extra'
            WHEN len(diffs) > 0 THEN 'differs' ELSE 'equal' END AS status,
       CASE WHEN sid IS NOT NULL AND rid IS NOT NULL THEN diffs ELSE CAST([] AS VARCHAR[]) END AS differing
FROM joined"""

RECONCILE_DRIVERS = _with(_CHANGE_CTES, _DRIVER_SILVER_CTE) + r"""
, joined AS (
    SELECT s.id AS sid, r.id AS rid,
           list_sort(list_filter([
               CASE WHEN s.name IS DISTINCT FROM r.name THEN 'name' END,
               CASE WHEN s.license_number IS DISTINCT FROM r.license_number THEN 'license_number' END,
               CASE WHEN s.city IS DISTINCT FROM r.city THEN 'city' END,
               CASE WHEN s.active IS DISTINCT FROM r.active THEN 'active' END,
               CASE WHEN s.phone IS DISTINCT FROM r.phone THEN 'phone' END,
               CASE WHEN s.rating IS DISTINCT FROM CAST(r.rating AS DOUBLE) THEN 'rating' END,
               CASE WHEN TRY_CAST(s.created_at AS BIGINT) IS DISTINCT FROM epoch_us(r.created_at) THEN 'created_at' END
           ], lambda x: x IS NOT NULL)) AS diffs
    FROM driver_silver s FULL OUTER JOIN src_drivers r ON s.id = r.id
)
SELECT COALESCE(sid, rid) AS id,
       CASE WHEN sid IS NULL THEN 'missing' WHEN rid IS NULL THEN 'extra'
            WHEN len(diffs) > 0 THEN 'differs' ELSE 'equal' END AS status,
       CASE WHEN sid IS NOT NULL AND rid IS NOT NULL THEN diffs ELSE CAST([] AS VARCHAR[]) END AS differing
FROM joined"""

SOURCE_ROW_COUNTS = r"""
SELECT CAST((SELECT count(*) FROM src_customers) AS BIGINT) AS customers,
       CAST((SELECT count(*) FROM src_drivers) AS BIGINT) AS drivers"""

HEALTH_ALERTS = _HEALTH_ALERTS_SELECT

ACTIVE_ALERTS = r"""
WITH h AS (
    SELECT timezone('UTC', run_timestamp) AS run_timestamp, events_c + events_u + events_d + events_r AS total_events,
           silver_pg_delta, processing_lag_seconds
    FROM health_runs
), a AS (
    SELECT *, CASE WHEN silver_pg_delta <> 0 THEN 'DATA DRIFT' END AS drift_alert,
           CASE WHEN total_events = 0 THEN 'SOURCE DOWN' END AS silence_alert,
           CASE WHEN processing_lag_seconds > 300 THEN 'HIGH LAG' END AS lag_alert
    FROM h
)
SELECT run_timestamp, CAST(total_events AS BIGINT) AS total_events, silver_pg_delta, processing_lag_seconds,
       drift_alert, silence_alert, lag_alert
FROM a WHERE drift_alert IS NOT NULL OR silence_alert IS NOT NULL OR lag_alert IS NOT NULL
ORDER BY run_timestamp DESC, processing_lag_seconds DESC NULLS LAST"""

DRIFT_RUNS = r"""
SELECT timezone('UTC', run_timestamp) AS run_timestamp, silver_row_count, silver_pg_delta
FROM health_runs WHERE silver_pg_delta <> 0 ORDER BY run_timestamp DESC"""

AVG_LAG_LAST_RUNS = r"""
SELECT CAST(round(avg(processing_lag_seconds), 2) AS DOUBLE) AS avg_lag_seconds
FROM (SELECT processing_lag_seconds FROM health_runs
      ORDER BY run_timestamp DESC, processing_lag_seconds DESC NULLS LAST LIMIT 10)"""

HEALTH_HISTORY = r"""
SELECT timezone('UTC', run_timestamp) AS run_timestamp, * EXCLUDE (run_timestamp) FROM health_runs
ORDER BY run_timestamp DESC, processing_lag_seconds DESC NULLS LAST LIMIT 20"""

DAILY_HEALTH_SUMMARY = "WITH a AS (" + _HEALTH_ALERTS_SELECT + r""")
SELECT CAST(run_timestamp AS DATE) AS run_date, CAST(count(*) AS BIGINT) AS runs,
       avg(processing_lag_seconds) AS avg_lag_seconds, max(processing_lag_seconds) AS max_lag_seconds,
       CAST(count(drift_alert) AS BIGINT) AS drift_runs, CAST(count(silence_alert) AS BIGINT) AS silent_runs,
       CAST(count(lag_alert) AS BIGINT) AS lag_runs
FROM a GROUP BY run_date"""

ALERT_EPISODES = "WITH a AS (" + _HEALTH_ALERTS_SELECT + r"""),
o AS (
    SELECT *, row_number() OVER (ORDER BY run_timestamp, processing_lag_seconds DESC NULLS LAST,
                                 hash(run_timestamp, events_c, events_u, events_d, events_r, bronze_row_count,
                                      silver_row_count, bronze_silver_delta, silver_pg_delta, new_customers,
                                      updated_customers, deleted_customers, processing_lag_seconds)) AS pos
    FROM a
),
k AS (
    SELECT 'drift' AS alert, run_timestamp, pos FROM o WHERE drift_alert IS NOT NULL
    UNION ALL SELECT 'silence', run_timestamp, pos FROM o WHERE silence_alert IS NOT NULL
    UNION ALL SELECT 'lag', run_timestamp, pos FROM o WHERE lag_alert IS NOT NULL
),
g AS (SELECT *, pos - row_number() OVER (PARTITION BY alert ORDER BY pos) AS island FROM k)
SELECT alert, min(run_timestamp) AS started_at, max(run_timestamp) AS ended_at, CAST(count(*) AS BIGINT) AS runs
FROM g GROUP BY alert, island"""

_MARKS_CTE = r"""
marks AS (SELECT topic, "partition", max(max_offset) AS max_offset FROM offset_marks GROUP BY ALL)"""

CHANGE_LOG_RANGE = _with(_MARKS_CTE) + r"""
SELECT c.* FROM change_messages c LEFT JOIN marks m ON m.topic = c.topic AND m."partition" = c."partition"
WHERE c.topic = 'appsrv.public.drivers' AND (m.max_offset IS NULL OR c."offset" > m.max_offset)"""

TRIP_LOG_RANGE = _with(_MARKS_CTE) + r"""
SELECT t.* FROM trip_messages t LEFT JOIN marks m ON m.topic = t.topic AND m."partition" = t."partition"
WHERE t.topic = 'trips.yellow' AND (m.max_offset IS NULL OR t."offset" > m.max_offset)"""

NEW_RECORDS_SINCE_MARKS = _with(_MARKS_CTE) + r"""
, logs AS (SELECT topic, "partition", "offset" FROM change_messages
           UNION ALL SELECT topic, "partition", "offset" FROM trip_messages)
SELECT l.topic, l."partition",
       CAST(count(DISTINCT CASE WHEN m.max_offset IS NULL OR l."offset" > m.max_offset THEN l."offset" END) AS BIGINT) AS new_records,
       min(CASE WHEN m.max_offset IS NULL OR l."offset" > m.max_offset THEN l."offset" END) AS first_offset,
       max(CASE WHEN m.max_offset IS NULL OR l."offset" > m.max_offset THEN l."offset" END) AS last_offset,
       bool_or(m.max_offset IS NOT NULL) AS marked
FROM logs l LEFT JOIN marks m ON m.topic = l.topic AND m."partition" = l."partition"
GROUP BY l.topic, l."partition"
"""

NEXT_OFFSET_MARKS = r"""
WITH seen AS (
    SELECT topic, "partition", max("offset") AS max_offset FROM change_messages WHERE value IS NOT NULL GROUP BY ALL
    UNION ALL SELECT topic, "partition", max("offset") FROM trip_messages GROUP BY ALL
    UNION ALL SELECT topic, "partition", max_offset FROM offset_marks
)
SELECT topic, "partition", max(max_offset) AS max_offset FROM seen GROUP BY ALL"""

DUPLICATE_DELIVERIES = r"""
WITH logs AS (SELECT topic, "partition", "offset" FROM change_messages
              UNION ALL SELECT topic, "partition", "offset" FROM trip_messages)
SELECT topic, "partition", "offset", CAST(count(*) AS BIGINT) AS copies FROM logs GROUP BY ALL HAVING count(*) > 1"""

TRIPS_SILVER = _with(_TRIP_CTES) + "SELECT * EXCLUDE (kafka_timestamp) FROM trip_silver"

TRIPS_GOLD_HOURLY = _with(_TRIP_CTES) + "SELECT * FROM trip_gold"

TOP_ZONES_BY_REVENUE = _with(_TRIP_CTES) + r"""
SELECT pickup_hour, pickup_zone, trip_count, round(total_revenue, 2) AS total_revenue
FROM trip_gold ORDER BY total_revenue DESC, pickup_hour ASC, pickup_zone ASC NULLS LAST LIMIT 10"""

TRIP_FLOWS = _with(_TRIP_CTES) + r"""
SELECT pickup_zone, dropoff_zone, CAST(count(*) AS BIGINT) AS trips, sum(total_amount) AS revenue,
       avg(trip_distance) AS avg_distance
FROM trip_silver GROUP BY ALL"""

TRIP_REJECTS = _with(_TRIP_CTES) + r"""
SELECT kafka_partition, kafka_offset, reason, value_text FROM trip_checked WHERE reason IS NOT NULL"""

TRIP_QUALITY_DAILY = _with(_TRIP_CTES) + r"""
SELECT CAST(kafka_timestamp AS DATE) AS log_date, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS clean,
       CAST(count(*) FILTER (WHERE reason = 'malformed') AS BIGINT) AS malformed,
       CAST(count(*) FILTER (WHERE reason = 'pickup_time') AS BIGINT) AS pickup_time,
       CAST(count(*) FILTER (WHERE reason = 'dropoff_time') AS BIGINT) AS dropoff_time,
       CAST(count(*) FILTER (WHERE reason = 'fare') AS BIGINT) AS fare,
       CAST(count(*) FILTER (WHERE reason = 'distance') AS BIGINT) AS distance,
       CAST(count(*) FILTER (WHERE reason = 'passengers') AS BIGINT) AS passengers
FROM trip_checked GROUP BY log_date"""

TRIP_RESENDS = _with(_TRIP_CTES) + r"""
SELECT vendor_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id,
       CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT kafka_partition) AS BIGINT) AS partitions,
       min(total_amount) AS min_total, max(total_amount) AS max_total
FROM trip_clean GROUP BY ALL HAVING count(*) > 1"""

UNMATCHED_ZONE_TRIPS = _with(_TRIP_CTES) + r"""
, u AS (SELECT pu_location_id AS location_id, 1 AS p, 0 AS d FROM trip_silver WHERE pickup_zone IS NULL
        UNION ALL SELECT do_location_id, 0, 1 FROM trip_silver WHERE dropoff_zone IS NULL)
SELECT location_id, CAST(sum(p) AS BIGINT) AS pickups, CAST(sum(d) AS BIGINT) AS dropoffs FROM u GROUP BY location_id"""

LATE_TRIPS_DAILY = _with(_TRIP_CTES) + r"""
, d AS (SELECT CAST(pickup_datetime AS DATE) AS pickup_date,
               (epoch_us(kafka_timestamp) - epoch_us(dropoff_datetime)) / 1000000.0 AS delay FROM trip_silver)
SELECT pickup_date, CAST(count(*) AS BIGINT) AS trips, CAST(count(*) FILTER (WHERE delay > 3600) AS BIGINT) AS late_trips,
       CAST(max(delay) AS DOUBLE) AS max_delay_seconds
FROM d GROUP BY pickup_date"""

ZONE_DAILY_DEMAND = _with(_TRIP_CTES) + r"""
SELECT CAST(t.pickup_datetime AS DATE) AS pickup_date, z."Borough" AS borough, CAST(count(*) AS BIGINT) AS trips,
       sum(t.total_amount) AS revenue, avg(t.fare_amount) AS avg_fare
FROM trip_silver t LEFT JOIN zones z ON z."LocationID" = t.pu_location_id GROUP BY ALL"""

TRIP_LAYER_CHECK = _with(_TRIP_CTES) + r"""
, c AS (SELECT (SELECT count(*) FROM trip_log) AS bronze_rows, (SELECT count(*) FROM trip_silver) AS silver_rows,
               (SELECT count(*) FROM trip_gold) AS gold_rows, (SELECT COALESCE(sum(trip_count), 0) FROM trip_gold) AS gold_trips)
SELECT CAST(bronze_rows AS BIGINT) AS bronze_rows, CAST(silver_rows AS BIGINT) AS silver_rows,
       CAST(gold_rows AS BIGINT) AS gold_rows, CAST(gold_trips AS BIGINT) AS gold_trips,
       gold_trips = silver_rows AND silver_rows <= bronze_rows AND gold_rows <= silver_rows
           AND bronze_rows > 0 AND silver_rows > 0 AND gold_rows > 0 AS consistent
FROM c"""

TABLE_ROW_COUNTS = _with(_CHANGE_CTES, _CUSTOMER_SILVER_CTE, _DRIVER_SILVER_CTE, _TRIP_CTES) + r"""
SELECT 'change_messages' AS label, CAST(count(*) AS BIGINT) AS "rows" FROM change_messages
UNION ALL SELECT 'trip_messages', count(*) FROM trip_messages
UNION ALL SELECT 'cdc_bronze', count(*) FROM change_checked WHERE NOT tombstone
UNION ALL SELECT 'customer_silver', count(*) FROM customer_silver
UNION ALL SELECT 'driver_silver', count(*) FROM driver_silver
UNION ALL SELECT 'trip_bronze', count(*) FROM trip_log
UNION ALL SELECT 'trip_silver', count(*) FROM trip_silver
UNION ALL SELECT 'trip_gold', count(*) FROM trip_gold"""

# Query name -> SQL stating its result.
ORACLE_SQL = {
    "cdc_rejects": CDC_REJECTS,
    "customers_by_country": CUSTOMERS_BY_COUNTRY,
    "drivers_by_city": DRIVERS_BY_CITY,
    "key_change_frequency": KEY_CHANGE_FREQUENCY,
    "image_key_timeline": IMAGE_KEY_TIMELINE,
    "discover_new_columns": DISCOVER_NEW_COLUMNS,
    "capture_delay_hourly": CAPTURE_DELAY_HOURLY,
    "out_of_order_changes": OUT_OF_ORDER_CHANGES,
    "customer_change_timeline": CUSTOMER_CHANGE_TIMELINE,
    "driver_change_timeline": DRIVER_CHANGE_TIMELINE,
    "latest_change_records": LATEST_CHANGE_RECORDS,
    "change_history_hourly": CHANGE_HISTORY_HOURLY,
    "layer_deltas": LAYER_DELTAS,
    "drift_by_table": DRIFT_BY_TABLE,
    "processing_lag": PROCESSING_LAG,
    "events_since_last_run": EVENTS_SINCE_LAST_RUN,
    "health_run": HEALTH_RUN,
    "validate_mirror": VALIDATE_MIRROR,
    "reconcile_customers": RECONCILE_CUSTOMERS,
    "reconcile_drivers": RECONCILE_DRIVERS,
    "source_row_counts": SOURCE_ROW_COUNTS,
    "health_alerts": HEALTH_ALERTS,
    "active_alerts": ACTIVE_ALERTS,
    "drift_runs": DRIFT_RUNS,
    "avg_lag_last_runs": AVG_LAG_LAST_RUNS,
    "health_history": HEALTH_HISTORY,
    "daily_health_summary": DAILY_HEALTH_SUMMARY,
    "alert_episodes": ALERT_EPISODES,
    "change_log_range": CHANGE_LOG_RANGE,
    "trip_log_range": TRIP_LOG_RANGE,
    "new_records_since_marks": NEW_RECORDS_SINCE_MARKS,
    "next_offset_marks": NEXT_OFFSET_MARKS,
    "duplicate_deliveries": DUPLICATE_DELIVERIES,
    "trips_silver": TRIPS_SILVER,
    "trips_gold_hourly": TRIPS_GOLD_HOURLY,
    "top_zones_by_revenue": TOP_ZONES_BY_REVENUE,
    "trip_flows": TRIP_FLOWS,
    "trip_rejects": TRIP_REJECTS,
    "trip_quality_daily": TRIP_QUALITY_DAILY,
    "trip_resends": TRIP_RESENDS,
    "unmatched_zone_trips": UNMATCHED_ZONE_TRIPS,
    "late_trips_daily": LATE_TRIPS_DAILY,
    "zone_daily_demand": ZONE_DAILY_DEMAND,
    "trip_layer_check": TRIP_LAYER_CHECK,
    "table_row_counts": TABLE_ROW_COUNTS,
}


# --- Incremental merges: records at or below the stored marks form batch 1,
# the rest batch 2; each batch is reduced on its own, batch 2 wins.

_TRIP_BATCH_CTES = _MARKS_CTE + r""",
trip_batched AS (
    SELECT c.*, CASE WHEN m.max_offset IS NOT NULL AND c.kafka_offset <= m.max_offset THEN 1 ELSE 2 END AS batch
    FROM trip_clean c LEFT JOIN marks m ON m.topic = 'trips.yellow' AND m."partition" = c.kafka_partition
),
trip_batch_kept AS (
    SELECT * FROM trip_batched
    QUALIFY row_number() OVER (PARTITION BY batch, vendor_id, pickup_datetime, dropoff_datetime, pu_location_id,
                                            do_location_id ORDER BY kafka_partition ASC, kafka_offset DESC) = 1
),
trip_after AS (
    SELECT * FROM trip_batch_kept b
    WHERE batch = 2 OR NOT EXISTS (
        SELECT 1 FROM trip_batch_kept n WHERE n.batch = 2
          AND n.vendor_id IS NOT DISTINCT FROM b.vendor_id AND n.pickup_datetime IS NOT DISTINCT FROM b.pickup_datetime
          AND n.dropoff_datetime IS NOT DISTINCT FROM b.dropoff_datetime
          AND n.pu_location_id IS NOT DISTINCT FROM b.pu_location_id
          AND n.do_location_id IS NOT DISTINCT FROM b.do_location_id)
),
trip_after_silver AS (
    SELECT t.vendor_id, t.pickup_datetime, t.dropoff_datetime, t.passenger_count, t.trip_distance, t.ratecode_id,
           t.store_and_fwd_flag, t.pu_location_id, t.do_location_id, t.payment_type, t.fare_amount, t.extra,
           t.mta_tax, t.tip_amount, t.tolls_amount, t.total_amount, t.congestion_surcharge, t.airport_fee,
           t.cbd_congestion_fee, zp."Zone" AS pickup_zone, zd."Zone" AS dropoff_zone,
           t.kafka_partition, t.kafka_offset, t.batch
    FROM trip_after t
    LEFT JOIN zones zp ON zp."LocationID" = t.pu_location_id
    LEFT JOIN zones zd ON zd."LocationID" = t.do_location_id
)"""

TRIPS_INCREMENTAL_SILVER = _with(_TRIP_CTES, _TRIP_BATCH_CTES) + "SELECT * EXCLUDE (batch) FROM trip_after_silver"

TRIPS_GOLD_REFRESH = _with(_TRIP_CTES, _TRIP_BATCH_CTES) + r"""
, touched AS (SELECT DISTINCT CAST(pickup_datetime AS DATE) AS d FROM trip_batch_kept WHERE batch = 2)
SELECT date_trunc('hour', pickup_datetime) AS pickup_hour, pickup_zone,
       CAST(count(*) AS BIGINT) AS trip_count, avg(fare_amount) AS avg_fare,
       avg(trip_distance) AS avg_distance, sum(total_amount) AS total_revenue
FROM trip_after_silver WHERE CAST(pickup_datetime AS DATE) IN (SELECT d FROM touched) GROUP BY ALL"""

TRIP_MERGE_STATS = _with(_TRIP_CTES, _MARKS_CTE) + r"""
, tagged AS (
    SELECT c.*, CASE WHEN m.max_offset IS NOT NULL AND c.kafka_offset <= m.max_offset THEN 1 ELSE 2 END AS batch
    FROM trip_checked c LEFT JOIN marks m ON m.topic = 'trips.yellow' AND m."partition" = c.kafka_partition
),
kept AS (
    SELECT * FROM tagged WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY batch, vendor_id, pickup_datetime, dropoff_datetime, pu_location_id,
                                            do_location_id ORDER BY kafka_partition ASC, kafka_offset DESC) = 1
),
second AS (
    SELECT s.*, EXISTS (
        SELECT 1 FROM kept f WHERE f.batch = 1
          AND f.vendor_id IS NOT DISTINCT FROM s.vendor_id AND f.pickup_datetime IS NOT DISTINCT FROM s.pickup_datetime
          AND f.dropoff_datetime IS NOT DISTINCT FROM s.dropoff_datetime
          AND f.pu_location_id IS NOT DISTINCT FROM s.pu_location_id
          AND f.do_location_id IS NOT DISTINCT FROM s.do_location_id) AS present
    FROM kept s WHERE s.batch = 2
)
SELECT CAST((SELECT count(*) FROM tagged WHERE batch = 2) AS BIGINT) AS batch_records,
       CAST((SELECT count(*) FROM tagged WHERE batch = 2 AND reason IS NOT NULL) AS BIGINT) AS rejected,
       CAST((SELECT count(*) FROM second WHERE NOT present) AS BIGINT) AS inserted,
       CAST((SELECT count(*) FROM second WHERE present) AS BIGINT) AS updated"""

_CHANGE_BATCH_CTES = _MARKS_CTE + r""",
change_batched AS (
    SELECT a.*, CASE WHEN m.max_offset IS NOT NULL AND a."offset" <= m.max_offset THEN 1 ELSE 2 END AS batch
    FROM applicable a LEFT JOIN marks m ON m.topic = a.topic AND m."partition" = a."partition"
),
batch_winners AS (
    SELECT * FROM change_batched
    QUALIFY row_number() OVER (PARTITION BY topic, batch, id
                               ORDER BY ts_ms DESC NULLS LAST, lsn DESC NULLS LAST, "offset" DESC, "partition" DESC) = 1
),
incremental_winners AS (
    SELECT * FROM batch_winners
    QUALIFY row_number() OVER (PARTITION BY topic, id ORDER BY batch DESC) = 1
)"""

CDC_MERGE_STATS = _with(_CHANGE_CTES, _CHANGE_BATCH_CTES) + r"""
, second AS (
    SELECT s.topic, s.op, EXISTS (SELECT 1 FROM batch_winners f WHERE f.batch = 1 AND f.topic = s.topic
                                  AND f.id = s.id AND f.op <> 'd') AS present
    FROM batch_winners s WHERE s.batch = 2
),
topics AS (SELECT unnest(['appsrv.public.customers', 'appsrv.public.drivers']) AS topic)
SELECT t.topic,
       CAST(count(s.op) FILTER (WHERE s.op <> 'd' AND NOT s.present) AS BIGINT) AS inserted,
       CAST(count(s.op) FILTER (WHERE s.op <> 'd' AND s.present) AS BIGINT) AS updated,
       CAST(count(s.op) FILTER (WHERE s.op = 'd' AND s.present) AS BIGINT) AS deleted,
       CAST(count(s.op) FILTER (WHERE s.op = 'd' AND NOT s.present) AS BIGINT) AS unknown_deletes
FROM topics t LEFT JOIN second s ON s.topic = t.topic GROUP BY t.topic"""

# Declared columns of mirrors whose further columns depend on the data.

_DECLARED_CUSTOMER = r"""
SELECT id, json_extract_string(after_img, '$.name') AS name, json_extract_string(after_img, '$.email') AS email,
       json_extract_string(after_img, '$.country') AS country,
       json_extract_string(after_img, '$.created_at') AS created_at, json_extract_string(after_img, '$.phone') AS phone
"""

_DECLARED_DRIVER = r"""
SELECT id, json_extract_string(after_img, '$.name') AS name,
       json_extract_string(after_img, '$.license_number') AS license_number,
       TRY_CAST(json_extract_string(after_img, '$.rating') AS DOUBLE) AS rating,
       json_extract_string(after_img, '$.city') AS city,
       CASE WHEN json_type(after_img, '$.active') = 'BOOLEAN' THEN json_extract_string(after_img, '$.active') = 'true' END AS active,
       json_extract_string(after_img, '$.created_at') AS created_at, json_extract_string(after_img, '$.phone') AS phone
"""

INCREMENTAL_CUSTOMERS_DECLARED = _with(_CHANGE_CTES, _CHANGE_BATCH_CTES) + _DECLARED_CUSTOMER + r"""
FROM incremental_winners WHERE topic = 'appsrv.public.customers' AND op <> 'd'"""

INCREMENTAL_DRIVERS_DECLARED = _with(_CHANGE_CTES, _CHANGE_BATCH_CTES) + _DECLARED_DRIVER + r"""
FROM incremental_winners WHERE topic = 'appsrv.public.drivers' AND op <> 'd'"""

STATE_AS_OF_DECLARED = _with(_CHANGE_CTES) + r"""
, early AS (
    SELECT * FROM applicable WHERE topic = 'appsrv.public.customers'
      AND ts_ms <= CAST(epoch(TIMESTAMP '2026-03-16 00:00:00') AS BIGINT) * 1000
    QUALIFY row_number() OVER (PARTITION BY id
                               ORDER BY ts_ms DESC NULLS LAST, lsn DESC NULLS LAST, "offset" DESC, "partition" DESC) = 1
)""" + _DECLARED_CUSTOMER + "FROM early WHERE op <> 'd'"

BATCHED_REPLAY_DECLARED = _with(_CHANGE_CTES) + r"""
, by_day AS (
    SELECT * FROM applicable WHERE topic = 'appsrv.public.customers'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY CAST(ts AS DATE) DESC, ts_ms DESC NULLS LAST,
                               lsn DESC NULLS LAST, "offset" DESC, "partition" DESC) = 1
)""" + _DECLARED_CUSTOMER + "FROM by_day WHERE op <> 'd'"

ORACLE_SQL.update({
    "trips_incremental_silver": TRIPS_INCREMENTAL_SILVER,
    "trips_gold_refresh": TRIPS_GOLD_REFRESH,
    "trip_merge_stats": TRIP_MERGE_STATS,
    "cdc_merge_stats": CDC_MERGE_STATS,
})

# Jobs whose columns grow with the data: SQL of their declared columns.
DECLARED_COLUMNS_SQL = {
    "cdc_silver_customers": CUSTOMER_SILVER_COLUMNS,
    "cdc_silver_drivers": DRIVER_SILVER_COLUMNS,
    "cdc_incremental_customers": INCREMENTAL_CUSTOMERS_DECLARED,
    "cdc_incremental_drivers": INCREMENTAL_DRIVERS_DECLARED,
    "cdc_replay_backfill": INCREMENTAL_CUSTOMERS_DECLARED,
    "cdc_crash_recovery": INCREMENTAL_CUSTOMERS_DECLARED,
    "state_as_of": STATE_AS_OF_DECLARED,
    "cdc_batched_replay": BATCHED_REPLAY_DECLARED,
}
