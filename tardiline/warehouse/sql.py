"""Independent DuckDB SQL reference implementations of the warehouse queries."""

from tardiline.functions.sql import (
    finite_or_null,
    parse_decimal,
    parse_integer,
    parse_log_time,
    rush_flag,
    schedule_seconds,
)
from tardiline.schemas import WEATHER_MEASURES

WINTER_CTES = f"""
logged AS (SELECT *, {parse_log_time('event_time')} AS logged_at FROM delay_log),
dated AS (
    SELECT trip_id, stop_id, stop_sequence, actual_arrival_delay AS delay, logged_at::DATE AS date,
           hour(logged_at)::INT AS hod
    FROM logged WHERE event_time IS NULL OR logged_at IS NOT NULL),
clean AS (SELECT * FROM dated WHERE trip_id IS NOT NULL),
winter AS (SELECT * FROM clean WHERE month(date) NOT BETWEEN 5 AND 10)"""

# Requires a preceding `winter` CTE.
FACTS_CTES = f"""
joinable AS (
    SELECT *, row_number() OVER () AS delay_no FROM winter
    WHERE date IN (SELECT feed_date FROM daily_trips INTERSECT SELECT feed_date FROM daily_routes
                   INTERSECT SELECT feed_date FROM daily_stop_times)),
matches AS (
    SELECT d.date, d.hod, d.trip_id, d.stop_id, d.delay, t.route_id, r.route_type, t.direction_id,
           s.shape_dist_traveled, {', '.join(f'{finite_or_null(name)} AS {name}' for name in WEATHER_MEASURES)},
           delay_no, t.feed_date IS NULL AS no_trip, s.feed_date IS NULL AS no_stop_time,
           w.obs_date IS NULL AS no_weather
    FROM joinable d
    LEFT JOIN daily_trips t ON t.feed_date = d.date AND t.trip_id = d.trip_id
    LEFT JOIN daily_routes r ON r.feed_date = d.date AND r.route_id = t.route_id
    LEFT JOIN daily_stop_times s ON s.feed_date = d.date AND s.trip_id = d.trip_id AND s.stop_id = d.stop_id
    LEFT JOIN weather_hours w ON w.obs_date = d.date AND w.hod = d.hod),
facts AS (SELECT * EXCLUDE (delay_no, no_trip, no_stop_time, no_weather) FROM matches)"""

DISTINCT_TRIP_STOPS = """
SELECT count(*) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT trip_id, stop_id FROM delay_log)) AS n_pairs
FROM delay_log"""

NULL_PROFILE = f"WITH {WINTER_CTES} " + " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, '{name}' AS column_name, count(*) - count({name}) AS n_null,
               count(*) AS n_rows FROM {table}"""
    for stage, table in (("before", "dated"), ("after", "clean"))
    for name in ("trip_id", "stop_id", "delay", "date", "hod")
)

SEASON_COUNTS = f"WITH {WINTER_CTES} " + " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, count(*) AS n_rows, count(*) FILTER (month(date) BETWEEN 5 AND 10) AS may_oct,
               count(*) FILTER (month(date) NOT BETWEEN 5 AND 10) AS nov_apr FROM {stage}"""
    for stage in ("clean", "winter")
)

DAY_SLICE = f"""WITH {WINTER_CTES}
SELECT date, hod, trip_id, stop_id, delay FROM winter WHERE date = DATE '2024-02-29'"""

LOCAL_TIME_DELAYS = """
WITH localized AS (
    SELECT trip_id, stop_id, actual_arrival_delay AS delay, feed_epoch,
           timezone('Europe/Berlin',
                    to_timestamp(CASE WHEN feed_epoch BETWEEN 0 AND 4102444800 THEN feed_epoch END)) AS local_time
    FROM delay_log)
SELECT *, local_time::DATE AS local_date, hour(local_time)::INT AS local_hod FROM localized"""

TYPED_SCHEDULE = f"""
WITH typed AS (
    SELECT feed_date, trip_id, stop_id, {parse_integer('s.stop_sequence')} AS stop_sequence,
           {schedule_seconds('arrival_time')} AS arrival_sec,
           {schedule_seconds('departure_time')} AS departure_sec,
           {parse_decimal('s.shape_dist_traveled')} AS shape_dist_traveled,
           list_count([s.stop_sequence, arrival_time, departure_time, s.shape_dist_traveled]) AS n_texts
    FROM daily_stop_times s)
SELECT * EXCLUDE (n_texts),
       list_count([stop_sequence, arrival_sec, departure_sec, shape_dist_traveled]) < n_texts AS has_bad_cell
FROM typed"""

SCHEDULE_AVAILABILITY = f"""WITH {WINTER_CTES},
counted AS (
    SELECT date, n_delays,
           (SELECT count(*) FROM daily_trips WHERE feed_date = date) AS n_trips,
           (SELECT count(*) FROM daily_routes WHERE feed_date = date) AS n_routes,
           (SELECT count(*) FROM daily_stop_times WHERE feed_date = date) AS n_stop_times
    FROM (SELECT date, count(*) AS n_delays FROM winter GROUP BY date))
SELECT *, CASE WHEN least(n_trips, n_routes, n_stop_times) > 0 THEN 'complete'
               WHEN n_trips + n_routes + n_stop_times = 0 THEN 'missing' ELSE 'partial' END AS status
FROM counted"""

SCHEDULE_JOIN_BY_SEQUENCE = f"""WITH {WINTER_CTES}, {FACTS_CTES},
first_trips AS (
    SELECT feed_date AS date, trip_id, route_id, direction_id FROM daily_trips
    QUALIFY row_number() OVER (PARTITION BY feed_date, trip_id ORDER BY route_id, direction_id) = 1),
distances AS (
    SELECT feed_date AS date, trip_id, stop_id, stop_sequence, min(shape_dist_traveled) AS shape_dist_traveled
    FROM ({TYPED_SCHEDULE}) GROUP BY ALL)
SELECT date, hod, trip_id, stop_id, stop_sequence, delay, route_id, direction_id, shape_dist_traveled
FROM joinable
LEFT JOIN first_trips USING (date, trip_id)
LEFT JOIN distances USING (date, trip_id, stop_id, stop_sequence)"""

DELAY_BY_WEATHER = f"""WITH {WINTER_CTES}, {FACTS_CTES}
SELECT route_type, temperature <= 0 AS is_freezing, precipitation > 0 AS is_wet, snow_depth > 0 AS has_snow_cover,
       count(*) AS n_facts, count(delay) AS n_delays, avg(delay) AS mean_delay,
       median(delay::DOUBLE) AS median_delay
FROM facts GROUP BY ALL"""

ROUTE_HOUR_DELAYS = f"""WITH {WINTER_CTES}, {FACTS_CTES}
SELECT route_id, direction_id, hod, {rush_flag('hod')} AS is_rush, count(*) AS n_facts,
       count(*) FILTER (delay <= 30) AS n_low, count(*) FILTER (delay > 30 AND delay <= 180) AS n_med,
       count(*) FILTER (delay > 180) AS n_high, median(delay::DOUBLE) AS median_delay
FROM facts GROUP BY ALL"""

JOIN_MATCH_AUDIT = f"""WITH {WINTER_CTES}, {FACTS_CTES},
per_delay AS (SELECT date, delay_no, no_trip, no_stop_time, no_weather, count(*) AS n FROM matches GROUP BY ALL)
SELECT date, count(*) AS n_delays, sum(n)::BIGINT AS n_facts, count(*) FILTER (no_trip) AS n_no_trip,
       count(*) FILTER (no_stop_time) AS n_no_stop_time, count(*) FILTER (no_weather) AS n_no_weather,
       count(*) FILTER (n > 1) AS n_multiplied
FROM per_delay GROUP BY date"""

DATE_COVERAGE = f"""WITH {WINTER_CTES},
versions AS (
    SELECT feed_date AS date, count(*) AS n_tables
    FROM (SELECT DISTINCT feed_date FROM daily_trips UNION ALL SELECT DISTINCT feed_date FROM daily_routes
          UNION ALL SELECT DISTINCT feed_date FROM daily_stop_times)
    GROUP BY ALL),
days AS (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
         FROM (SELECT date FROM versions UNION SELECT date FROM clean WHERE year(date) <> 1970)),
counted AS (
    SELECT date, (SELECT count(*) FROM clean WHERE clean.date = days.date) AS n_delays,
           CASE WHEN n_tables = 3 THEN 'complete' WHEN n_tables > 0 THEN 'partial' ELSE 'missing' END AS schedule,
           (SELECT count(DISTINCT hod) FROM weather_hours
            WHERE obs_date = days.date AND hod BETWEEN 0 AND 23) AS n_weather_hours
    FROM days LEFT JOIN versions USING (date)),
judged AS (
    SELECT *, n_delays > 0 AND schedule = 'complete' AND n_weather_hours = 24 AS is_ready,
           if(is_ready, 'ready', concat_ws('+', if(n_delays = 0, 'no_delays', NULL),
                                           if(schedule <> 'complete', 'no_schedule', NULL),
                                           if(n_weather_hours < 24, 'no_weather', NULL))) AS status
    FROM counted)
SELECT *, count(*) OVER (PARTITION BY status) AS status_total FROM judged"""

# Requires a preceding `logged` CTE.
LATEST_REPORTS_CTES = f"""
calls AS (
    SELECT * FROM ({TYPED_SCHEDULE}) WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL AND stop_sequence IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed_date, trip_id, stop_sequence
                               ORDER BY stop_id, departure_sec, arrival_sec) = 1),
runs AS (
    SELECT feed_date, trip_id, count(*) AS n_calls, epoch(feed_date) + coalesce(min(departure_sec), 43200) AS start
    FROM calls GROUP BY feed_date, trip_id),
assigned AS (
    SELECT * FROM (SELECT *, row_number() OVER () AS row_no FROM logged) JOIN runs USING (trip_id)
    WHERE abs(epoch(logged_at) - start) <= 43200
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY abs(epoch(logged_at) - start), start, feed_date) = 1),
latest AS (
    SELECT *, count(*) OVER (PARTITION BY feed_date, trip_id, stop_sequence) AS n
    FROM assigned SEMI JOIN calls USING (feed_date, trip_id, stop_sequence, stop_id)
    QUALIFY row_number() OVER (PARTITION BY feed_date, trip_id, stop_sequence
                               ORDER BY logged_at DESC, actual_arrival_delay DESC, actual_departure_delay DESC) = 1)"""

WAREHOUSE_STOP_EVENTS = f"""WITH {WINTER_CTES}, {LATEST_REPORTS_CTES},
ground AS (
    SELECT obs_date, hod, avg({finite_or_null('temperature')}) AS temp_c, avg({finite_or_null('wind_speed')}) AS wind_ms,
           avg({finite_or_null('precipitation')}) AS fall
    FROM weather_hours GROUP BY ALL),
sky AS (
    SELECT obs_date, hod, avg({finite_or_null('visibility_km')}) AS sight, avg({finite_or_null('cloud_cover')}) AS cloud
    FROM sky_hours GROUP BY ALL),
hours AS (
    SELECT *, CASE WHEN fall <= 0 AND cloud >= 60 THEN 'clouds' WHEN fall <= 0 THEN 'clear'
                   WHEN fall > 0 AND temp_c <= 0 THEN 'snow' WHEN fall > 0 AND temp_c > 0 THEN 'rain' END AS state
    FROM ground FULL JOIN sky USING (obs_date, hod))
SELECT feed_date::VARCHAR || '/' || trip_id AS trip_id, stop_sequence, stop_id, event_time,
       actual_arrival_delay::DOUBLE AS arrival_delay_sec, actual_departure_delay::DOUBLE AS departure_delay_sec,
       state, temp_c, wind_ms, coalesce(sight, 8) AS visibility_km, (state = 'rain')::INT AS is_rain,
       (state = 'snow')::INT AS is_snow
FROM latest LEFT JOIN hours ON obs_date = logged_at::DATE AND hod = hour(logged_at)"""
