"""Independent DuckDB SQL implementations of the schedule queries."""

from tardiline.functions.sql import clip, schedule_seconds

EDGE = "route_id, direction_id, origin_stop_id, dest_stop_id"

NETWORK_CTES = f"""
timed AS (
    SELECT trip_id, stop_sequence, stop_id, {schedule_seconds('arrival_time')} AS arrival_sec,
           {schedule_seconds('departure_time')} AS departure_sec
    FROM stop_times),
planned AS (
    SELECT trip_id, stop_sequence AS origin_seq, lead(stop_sequence) OVER trip AS dest_seq, route_id,
           direction_id, stop_id AS origin_stop_id, lead(stop_id) OVER trip AS dest_stop_id,
           (lead(arrival_sec) OVER trip - departure_sec) / 60 AS hop_min
    FROM timed LEFT JOIN trips USING (trip_id)
    WINDOW trip AS (PARTITION BY trip_id ORDER BY stop_sequence)
    QUALIFY dest_seq IS NOT NULL),
edge_minutes AS (
    SELECT {EDGE}, {clip('median(hop_min)', 0.5, 60)} AS hop_min_med,
           {clip('avg(hop_min)', 0.5, 60)} AS hop_min_mean
    FROM planned WHERE direction_id IS NOT NULL GROUP BY {EDGE}),
representatives AS (
    SELECT route_id, direction_id, trip_id FROM stop_times JOIN trips USING (trip_id)
    WHERE direction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY route_id, direction_id ORDER BY stop_sequence DESC, trip_id) = 1),
stop_order AS (
    SELECT route_id, direction_id,
           (row_number() OVER (PARTITION BY trip_id ORDER BY stop_sequence) - 1)::INT AS stop_pos, stop_id, trip_id
    FROM representatives JOIN stop_times USING (trip_id))"""

SCHEDULE_SECONDS = f"WITH {NETWORK_CTES} SELECT * FROM timed"

SCHEDULED_HOPS = f"WITH {NETWORK_CTES} SELECT * FROM planned"

EDGE_HOP_MINUTES = f"WITH {NETWORK_CTES} SELECT * FROM edge_minutes"

ROUTE_STOP_ORDER = f"WITH {NETWORK_CTES} SELECT * FROM stop_order"
