"""Independent DuckDB SQL reference implementations of the prediction queries that need no trained model."""

from tardiline.functions.sql import (
    finite_or_null,
    parse_decimal,
    parse_wall_time,
    r_squared,
    rush_flag,
)
from tardiline.model.encoding import CATEGORICAL_FEATURES
from tardiline.model.sql import CATEGORY_CTES
from tardiline.network.sql import EDGE, NETWORK_CTES
from tardiline.segments.sql import SEGMENT_CTES
from tardiline.warehouse.sql import WINTER_CTES

_LATEST_ROUTES = "(SELECT * FROM daily_routes WHERE feed_date = (SELECT max(feed_date) FROM daily_routes))"

_DIRECTION_MATCH_CTES = """
first_calls AS (SELECT route_id, direction_id, stop_id, min(stop_pos) AS stop_pos FROM stop_order GROUP BY ALL),
served AS (
    SELECT route_id, o.stop_id AS origin_stop_id, d.stop_id AS dest_stop_id, direction_id AS served_by,
           o.stop_pos AS origin_pos, d.stop_pos AS dest_pos
    FROM first_calls o JOIN first_calls d USING (route_id, direction_id) WHERE o.stop_pos < d.stop_pos
    QUALIFY row_number() OVER (PARTITION BY route_id, o.stop_id, d.stop_id ORDER BY direction_id) = 1)"""

_ROUTING_ERRORS = """
    WHEN route_id IS NULL OR route_id NOT IN (SELECT route_id FROM stop_order) THEN 'unknown_route'
    WHEN served_by IS NULL THEN 'bad_stop_order'"""

_REQUEST_VALIDATION_CTES = f"""
checked AS (
    SELECT *, CASE {_ROUTING_ERRORS}
                   WHEN (departure_hour IS NOT NULL AND state IS NOT NULL AND isfinite(temp_c)
                         AND isfinite(wind_ms) AND isfinite(visibility_km)) IS NOT TRUE
                   THEN 'invalid_request' END AS error,
           coalesce({finite_or_null('origin_departure_delay_sec')}, 0) AS departure_delay
    FROM journey_requests LEFT JOIN served USING (route_id, origin_stop_id, dest_stop_id)),
accepted AS (SELECT * FROM checked WHERE error IS NULL)"""

_ROUTE_HOP_CTES = f"""
neighbours AS (
    SELECT route_id, direction_id, stop_pos, stop_id AS origin_stop_id,
           lead(stop_id) OVER (PARTITION BY route_id, direction_id ORDER BY stop_pos) AS dest_stop_id
    FROM stop_order QUALIFY dest_stop_id IS NOT NULL),
route_hops AS (
    SELECT {EDGE}, stop_pos, coalesce(hop_min_med, 3.5) AS sched_hop_min,
           coalesce(edge_rate_med, (SELECT median(rate) FROM segments), 4.4) AS prior_rate,
           CASE WHEN edge_rate_med IS NULL THEN 0 ELSE n END AS prior_n, prior_n / (prior_n + 20) AS alpha
    FROM neighbours LEFT JOIN edge_minutes USING ({EDGE}) LEFT JOIN edge_rates USING ({EDGE}))"""

_REQUESTED_HOP_CTES = f"""{SEGMENT_CTES}, {_DIRECTION_MATCH_CTES}, {_REQUEST_VALIDATION_CTES}, {_ROUTE_HOP_CTES},
requested_hops AS (
    SELECT r.* EXCLUDE (route_id, origin_stop_id, dest_stop_id), h.*, stop_pos - origin_pos + 1 AS hop_no
    FROM accepted r JOIN route_hops h ON h.route_id = r.route_id AND h.direction_id = served_by
    WHERE stop_pos >= origin_pos AND stop_pos < dest_pos)"""

# Requires a preceding `starts` CTE with each `journey` and its route, direction, positions and departure delay.
_ROLLOUT_CTES = """
walk AS (
    SELECT journey, route_id, direction_id, origin_pos AS stop_pos, dest_pos, 0.25 * departure_delay AS last_gain,
           0::DOUBLE AS gain_sec, 0::DOUBLE AS sched_min
    FROM starts
    UNION ALL
    SELECT journey, route_id, direction_id, stop_pos + 1, dest_pos,
           sched_hop_min * (alpha * prior_rate + (1 - alpha) * (1 + 0.1 * last_gain)) AS gain,
           gain_sec + gain, sched_min + sched_hop_min
    FROM walk JOIN route_hops USING (route_id, direction_id, stop_pos) WHERE stop_pos < dest_pos)"""

SORTED_OPTIONS = f"""WITH {WINTER_CTES},
options AS (
    SELECT 'route' AS kind, route_short_name AS value FROM {_LATEST_ROUTES}
    UNION SELECT 'stop', stop_name FROM stops
    UNION SELECT 'date', date::VARCHAR FROM winter)
SELECT kind, (row_number() OVER (PARTITION BY kind ORDER BY value))::INT AS option_no, value
FROM options WHERE value IS NOT NULL"""

RESOLVE_NAMES = f"""
WITH bodies AS (
    SELECT file_path, try(decode(file_bytes)) AS body FROM raw_files WHERE file_path LIKE 'requests/%.json'),
posts AS (SELECT file_path, CASE WHEN json_valid(body) THEN body END AS post FROM bodies),
stop_ids AS (SELECT stop_name, arg_max(stop_id, (line_no, stop_id)) AS stop_id FROM stops GROUP BY ALL),
route_ids AS (SELECT route_short_name, arg_max_null(route_id, line_no) AS route_id FROM {_LATEST_ROUTES} GROUP BY ALL),
fields AS (
    SELECT file_path, route_id, o.stop_id AS origin_stop_id, d.stop_id AS dest_stop_id,
           {parse_wall_time("(post ->> '$.departure_time')")} AS departure, post ->> '$.weather_state' AS state,
           {parse_decimal("(post ->> '$.temp_c')")} AS temp_c, {parse_decimal("(post ->> '$.wind_ms')")} AS wind_ms,
           {parse_decimal("(post ->> '$.visibility_km')")} AS visibility_km
    FROM posts
    LEFT JOIN route_ids ON route_short_name = (post ->> '$.route')
    LEFT JOIN stop_ids o ON o.stop_name = (post ->> '$.start_stop')
    LEFT JOIN stop_ids d ON d.stop_name = (post ->> '$.dest_stop')),
verdicts AS (
    SELECT file_path,
           CASE WHEN departure IS NULL THEN 'invalid_request'
                WHEN route_id || origin_stop_id || dest_stop_id IS NULL THEN 'invalid_name'
                WHEN state IS NULL OR list_count([temp_c, wind_ms, visibility_km]) < 3
                THEN 'invalid_request' END AS error
    FROM fields)
SELECT v.file_path, error, route_id, origin_stop_id, dest_stop_id, hour(departure)::INT AS hour,
       (isodow(departure) - 1)::INT AS dow, (dow >= 5)::INT AS is_weekend, state, temp_c, wind_ms, visibility_km
FROM verdicts v LEFT JOIN fields f ON f.file_path = v.file_path AND error IS NULL"""

RESOLVE_DIRECTION = f"""WITH {NETWORK_CTES}, {_DIRECTION_MATCH_CTES}, {_REQUEST_VALIDATION_CTES}
SELECT request_id, j.error, a.served_by AS direction_id, a.origin_pos, a.dest_pos
FROM checked j LEFT JOIN accepted a USING (request_id)"""

JOURNEY_HOPS = f"""WITH {_REQUESTED_HOP_CTES}
SELECT request_id, hop_no, {EDGE}, sched_hop_min, prior_rate, prior_n, alpha FROM requested_hops"""

INFERENCE_FEATURES = f"""WITH {_REQUESTED_HOP_CTES}
SELECT request_id, hop_no, {EDGE}, departure_hour AS hour,
       coalesce(h.is_rush, {rush_flag('departure_hour')}) AS is_rush, coalesce(h.dow, 2) AS dow,
       coalesce(h.is_weekend, (h.dow >= 5)::INT, 0) AS is_weekend, state, temp_c, wind_ms, visibility_km,
       coalesce(h.is_rain, (state = 'rain')::INT) AS is_rain, coalesce(h.is_snow, (state = 'snow')::INT) AS is_snow,
       sched_hop_min, 0.8::DOUBLE AS distance_km, coalesce({finite_or_null('h.headway_min')}, 10) AS headway_min,
       CASE WHEN hop_no = 1 THEN departure_delay / 4 END AS lag1_inc_sec,
       CASE WHEN hop_no = 1 THEN departure_delay ELSE 0 END AS origin_dep_delay_sec,
       prior_rate AS edge_hist_rate_mean
FROM requested_hops h"""

_ENCODINGS = ", ".join(
    f"""coalesce((SELECT mean_rate FROM category_means WHERE feature = '{name}' AND value = {name}),
                 (SELECT avg(target) FROM dealt)) AS enc_{name}"""
    for name in CATEGORICAL_FEATURES
)

TARGET_ENCODING_APPLY = f"""WITH {_REQUESTED_HOP_CTES}, {CATEGORY_CTES}
SELECT request_id, hop_no, {_ENCODINGS} FROM requested_hops"""

JOURNEY_ROLLOUT = f"""WITH RECURSIVE {_REQUESTED_HOP_CTES},
starts AS (SELECT request_id AS journey, served_by AS direction_id, * FROM accepted), {_ROLLOUT_CTES}
SELECT request_id, error, walk.dest_pos - origin_pos AS n_hops, gain_sec,
       CASE WHEN gain_sec < 0 THEN 0 ELSE gain_sec END AS predicted_delay_seconds
FROM checked LEFT JOIN walk ON journey = request_id AND stop_pos = walk.dest_pos"""

ROUTE_DELAY_MATRIX = f"""WITH RECURSIVE {SEGMENT_CTES}, {_ROUTE_HOP_CTES},
starts AS (
    SELECT stop_pos AS journey, route_id, direction_id, stop_pos AS origin_pos, 0::DOUBLE AS departure_delay,
           max(stop_pos) OVER (PARTITION BY route_id, direction_id) AS dest_pos
    FROM stop_order), {_ROLLOUT_CTES}
SELECT w.route_id, w.direction_id, journey AS origin_pos, w.stop_pos AS dest_pos, o.stop_id AS origin_stop_id,
       d.stop_id AS dest_stop_id, sched_min, gain_sec, greatest(gain_sec, 0) AS predicted_delay_seconds
FROM walk w JOIN stop_order d USING (route_id, direction_id, stop_pos)
JOIN stop_order o ON o.trip_id = d.trip_id AND o.stop_pos = journey
WHERE w.stop_pos > journey"""

BACKTEST_ROLLOUT_REPORT = f"""WITH RECURSIVE {SEGMENT_CTES}, {_DIRECTION_MATCH_CTES}, {_ROUTE_HOP_CTES},
replayed AS (
    SELECT trip_id || '/' || segment_no AS journey, route_id, served_by AS direction_id, origin_pos, dest_pos,
           coalesce(origin_dep_delay_sec, 0) AS departure_delay, inc_delay_sec AS truth,
           CASE {_ROUTING_ERRORS} WHEN inc_delay_sec IS NULL THEN 'no_truth' ELSE 'scored' END AS status
    FROM segments LEFT JOIN served USING (route_id, origin_stop_id, dest_stop_id)),
starts AS (SELECT * FROM replayed WHERE status = 'scored'), {_ROLLOUT_CTES},
metrics AS (
    SELECT avg(abs(greatest(gain_sec, 0) - truth)) AS mae, {r_squared('truth', 'greatest(gain_sec, 0)')} AS r2
    FROM walk JOIN starts USING (journey) WHERE stop_pos = walk.dest_pos HAVING count(*) >= 10)
SELECT count(*) FILTER (status = 'scored') AS n_scored, count(*) FILTER (status = 'unknown_route') AS n_unknown_route,
       count(*) FILTER (status = 'bad_stop_order') AS n_bad_stop_order,
       count(*) FILTER (status = 'no_truth') AS n_no_truth,
       (SELECT mae FROM metrics) AS mae_sec, (SELECT r2 FROM metrics) AS r2
FROM replayed"""
