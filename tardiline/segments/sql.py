"""Independent DuckDB SQL reference implementations of the segment queries."""

from tardiline.functions.sql import clip, finite_or_null, parse_wall_time, rush_flag
from tardiline.network.sql import EDGE, NETWORK_CTES

_WEATHER_COLUMNS = "state, temp_c, wind_ms, visibility_km, is_rain, is_snow"


def _headway_sql(partition_by: str) -> str:
    prev_departure = f"lag(event_ts) OVER (PARTITION BY {partition_by} ORDER BY event_ts, trip_id, segment_no)"
    return f"coalesce({clip(f'(epoch_us(event_ts) - epoch_us({prev_departure})) / 6e7', 1, 120)}, 10)"


SEGMENT_CTES = f"""{NETWORK_CTES},
stamped AS (SELECT *, {parse_wall_time('event_time')} AS event_ts FROM stop_events),
calendar AS (
    SELECT event_no, event_ts, coalesce(hour(event_ts), 12)::INT AS hour,
           coalesce(isodow(event_ts) - 1, 2)::INT AS dow, (dow >= 5)::INT AS is_weekend,
           {rush_flag('hour')} AS is_rush, trip_id, stop_id, state, is_rain, is_snow,
           {finite_or_null('arrival_delay_sec')} AS arrival_delay_sec,
           {finite_or_null('departure_delay_sec')} AS departure_delay_sec, {finite_or_null('temp_c')} AS temp_c,
           {finite_or_null('wind_ms')} AS wind_ms, {finite_or_null('visibility_km')} AS visibility_km
    FROM stamped),
calls AS (
    SELECT *, (row_number() OVER (PARTITION BY trip_id ORDER BY stop_sequence, event_no))::INT AS call_no
    FROM calendar LEFT JOIN trips USING (trip_id) LEFT JOIN timed USING (trip_id, stop_id)),
paired AS (
    SELECT o.*, o.call_no AS segment_no, o.event_no AS origin_event_no, o.stop_id AS origin_stop_id,
           d.stop_id AS dest_stop_id, o.stop_sequence AS origin_seq, d.stop_sequence AS dest_seq,
           d.arrival_delay_sec - o.departure_delay_sec AS inc_delay_sec,
           {clip('o.departure_delay_sec', -300, 1800)} AS origin_dep_delay_sec,
           coalesce({clip('(d.arrival_sec - o.departure_sec) / 60', 0.5, 60)}, 3.5) AS observed_min
    FROM calls o JOIN calls d ON d.trip_id = o.trip_id AND d.call_no = o.call_no + 1),
segments AS (
    SELECT *, {clip('lag(inc_delay_sec, 1, 0) OVER trip', -300, 1800)} AS lag1_inc_sec,
           {clip('inc_delay_sec / observed_min', -60, 300)} AS rate,
           {_headway_sql('trip_id, origin_stop_id')} AS trip_headway,
           {_headway_sql('route_id, origin_stop_id')} AS route_headway
    FROM paired WINDOW trip AS (PARTITION BY trip_id ORDER BY segment_no)),
edge_rates AS (
    SELECT {EDGE}, median(rate) AS edge_rate_med, avg(rate) AS edge_rate_mean, count(*) AS n
    FROM segments GROUP BY ALL),
sourced AS (
    SELECT s.*, (onward.arrival_sec - s.departure_sec) / 60 AS own_min, hop_min_med
    FROM segments s
    LEFT JOIN edge_minutes USING ({EDGE})
    LEFT JOIN timed onward ON onward.trip_id = s.trip_id AND onward.stop_sequence = s.origin_seq::BIGINT + 1),
rated AS (
    SELECT *, {clip('coalesce(own_min, hop_min_med, 3.5)', 0.5, 60)} AS sched_hop_min,
           CASE WHEN own_min IS NOT NULL THEN 'schedule' WHEN hop_min_med IS NOT NULL THEN 'edge'
                ELSE 'default' END AS hop_source,
           {clip('inc_delay_sec / sched_hop_min', -60, 300)} AS target_rate_sec_per_min
    FROM sourced),
by_hour AS (
    SELECT *, count(target_rate_sec_per_min) OVER earlier AS n_earlier,
           CASE WHEN n_earlier >= 5 THEN avg(target_rate_sec_per_min) OVER earlier
                ELSE (SELECT median(target_rate_sec_per_min) FROM rated) END AS edge_hist_rate_mean
    FROM rated
    WINDOW earlier AS (PARTITION BY {EDGE} ORDER BY hour, origin_seq, trip_id, segment_no
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""

_DISTANCE_CTES = f"""
places AS (SELECT stop_id, radians({finite_or_null('stop_lat')}) AS lat, radians({finite_or_null('stop_lon')}) AS lon FROM stops),
distances AS (
    SELECT trip_id, segment_no,
           CASE WHEN o.lat IS NULL OR d.lat IS NULL THEN 0.5
                ELSE 2 * 6371.0088 * asin(sqrt(pow(sin((d.lat - o.lat) / 2), 2)
                     + cos(o.lat) * cos(d.lat) * pow(sin((d.lon - o.lon) / 2), 2))) END AS distance_km
    FROM segments LEFT JOIN places o ON o.stop_id = origin_stop_id LEFT JOIN places d ON d.stop_id = dest_stop_id)"""

CALENDAR_FEATURES = f"WITH {SEGMENT_CTES} SELECT event_no, event_ts, hour, dow, is_weekend, is_rush FROM calendar"

EVENTS_WITH_SCHEDULE = f"""
SELECT event_no, stop_sequence, trip_id, stop_id, route_id, direction_id, arrival_time, departure_time,
       {finite_or_null('arrival_delay_sec')} AS arrival_delay_sec, {finite_or_null('departure_delay_sec')} AS departure_delay_sec
FROM stop_events LEFT JOIN trips USING (trip_id) LEFT JOIN stop_times USING (trip_id, stop_id)"""

ORDERED_PREVIEW = f"""
SELECT (row_number() OVER (ORDER BY trip_id, stop_sequence, event_no))::INT AS row_no, trip_id, stop_sequence,
       event_no, stop_id, route_id, direction_id, arrival_delay_sec
FROM ({EVENTS_WITH_SCHEDULE}) QUALIFY row_no <= 5"""

OBSERVED_SEGMENTS = f"""WITH {SEGMENT_CTES}
SELECT trip_id, segment_no, origin_event_no, {EDGE}, origin_seq, dest_seq, inc_delay_sec, lag1_inc_sec,
       origin_dep_delay_sec
FROM segments"""

SEGMENT_SCHED_HOP = f"""WITH {SEGMENT_CTES}
SELECT trip_id, segment_no, sched_hop_min, hop_source, target_rate_sec_per_min FROM rated"""

SEGMENT_DISTANCE = f"""WITH {SEGMENT_CTES}, {_DISTANCE_CTES}
SELECT trip_id, segment_no, origin_stop_id, dest_stop_id, distance_km
FROM segments JOIN distances USING (trip_id, segment_no)"""

HEADWAY_WITHIN_TRIP = f"""WITH {SEGMENT_CTES}
SELECT trip_id, segment_no, origin_stop_id, trip_headway AS headway_min FROM segments"""

HEADWAY_ACROSS_TRIPS = f"""WITH {SEGMENT_CTES}
SELECT trip_id, segment_no, route_id, origin_stop_id, route_headway AS headway_min FROM segments"""

EDGE_HISTORY_MEAN = f"WITH {SEGMENT_CTES} SELECT trip_id, segment_no, n_earlier, edge_hist_rate_mean FROM by_hour"

EDGE_HISTORY_BY_TIME = f"""WITH {SEGMENT_CTES}
SELECT trip_id, segment_no, event_ts, count(target_rate_sec_per_min) OVER earlier AS n_earlier,
       CASE WHEN n_earlier >= 5 THEN avg(target_rate_sec_per_min) OVER earlier END AS edge_hist_rate_mean
FROM rated
WINDOW earlier AS (PARTITION BY {EDGE}, event_ts IS NULL ORDER BY event_ts
                   RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP)"""

SEGMENT_FEATURES = f"""WITH {SEGMENT_CTES}, {_DISTANCE_CTES}
SELECT trip_id, segment_no, {EDGE}, origin_seq, dest_seq, hour, is_rush, dow, is_weekend, {_WEATHER_COLUMNS},
       sched_hop_min, distance_km, trip_headway AS headway_min, lag1_inc_sec, origin_dep_delay_sec,
       inc_delay_sec, target_rate_sec_per_min, edge_hist_rate_mean
FROM by_hour JOIN distances USING (trip_id, segment_no)"""

SEGMENT_GROUND_TRUTH = f"""WITH {SEGMENT_CTES}
SELECT trip_id, segment_no, {EDGE}, inc_delay_sec AS inc_delay_sec_true, origin_dep_delay_sec, hour, dow,
       is_weekend, route_headway AS headway_min, {_WEATHER_COLUMNS}
FROM segments"""

GLOBAL_RATE_MEDIAN = f"""WITH {SEGMENT_CTES}
SELECT median(rate) AS global_rate_med, count(rate) AS n_rates, count(*) AS n_segments FROM segments"""

WORST_EDGES_PER_ROUTE = f"""WITH {SEGMENT_CTES}
SELECT route_id, (row_number() OVER worst_first)::INT AS place, direction_id, origin_stop_id, dest_stop_id,
       edge_rate_med, n, edge_rate_med * coalesce(hop_min_med, 3.5) AS typical_gain_sec
FROM edge_rates JOIN edge_minutes USING ({EDGE}) WHERE edge_rate_med IS NOT NULL
WINDOW worst_first AS (PARTITION BY route_id
                       ORDER BY round(edge_rate_med, 6) DESC, n DESC, direction_id, origin_stop_id, dest_stop_id)
QUALIFY place <= 3"""
