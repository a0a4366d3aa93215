"""Independent DuckDB SQL reference implementations of the snapshot queries."""

_DELAY_COLUMNS = "actual_arrival_delay, arrival_uncertainty, actual_departure_delay, departure_uncertainty"

LIVE_STOP_CTES = """
trip_updates AS (
    SELECT snapshot_path, feed, feed_epoch, unnest(entities).trip_update AS trip,
           generate_subscripts(entities, 1) AS entity_no
    FROM feed_snapshots WHERE NOT is_corrupt),
updates AS (
    SELECT snapshot_path, feed, feed_epoch, entity_no, coalesce(trip.trip_id, '') AS trip_id,
           unnest(trip.stop_time_updates) AS u, generate_subscripts(trip.stop_time_updates, 1) AS update_no
    FROM trip_updates),
live AS (
    SELECT snapshot_path, feed, trip_id, coalesce(u.stop_sequence, 0) AS stop_sequence,
           coalesce(u.stop_id, '') AS stop_id,
           u.arrival.delay AS actual_arrival_delay, u.arrival.uncertainty AS arrival_uncertainty,
           u.departure.delay AS actual_departure_delay, u.departure.uncertainty AS departure_uncertainty,
           coalesce(feed_epoch, 0) AS feed_epoch
    FROM updates WHERE u IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_path, trip_id, coalesce(u.stop_sequence, 0)
                               ORDER BY entity_no DESC, update_no DESC) = 1)"""

_COMPLETED_COLUMNS = f"""
    snapshot_path, feed, make_timestamp(feed_epoch * 1000000) AS event_time, nullif(trip_id, '') AS trip_id,
    stop_sequence, nullif(stop_id, '') AS stop_id, {_DELAY_COLUMNS}, feed_epoch"""


def _build_completion_ctes(snapshot_filter: str) -> str:
    return f"""{LIVE_STOP_CTES},
neighbours AS (
    SELECT snapshot_path, feed, lead(snapshot_path) OVER in_order AS next_path,
           lead(feed_date) OVER in_order AS next_date
    FROM feed_snapshots WHERE {snapshot_filter}
    WINDOW in_order AS (PARTITION BY feed ORDER BY feed_date, snapshot_path)),
gone AS (
    SELECT live.*, next_path, next_date FROM live JOIN neighbours USING (snapshot_path)
    WHERE NOT EXISTS (SELECT 1 FROM live later WHERE later.snapshot_path = next_path
                      AND later.trip_id = live.trip_id AND later.stop_sequence = live.stop_sequence))"""


SNAPSHOT_DEDUP = f"WITH {LIVE_STOP_CTES} SELECT * FROM live"

COMPLETED_STOPS = f"WITH {_build_completion_ctes('true')} SELECT {_COMPLETED_COLUMNS} FROM gone WHERE next_path IS NOT NULL"

COMPLETED_STOPS_CORRECTED = f"""WITH {_build_completion_ctes('NOT is_corrupt')}
SELECT {_COMPLETED_COLUMNS}, CASE WHEN next_path IS NULL THEN 'end_of_feed' ELSE 'left_feed' END AS reason
FROM gone"""

SNAPSHOT_DIFFERENCE = f"""WITH {_build_completion_ctes('true')},
counted AS (
    SELECT snapshot_path, feed, next_path,
           (SELECT count(*) FROM gone WHERE gone.snapshot_path = n.snapshot_path) AS n_left,
           (SELECT count(*) FROM live WHERE live.snapshot_path = n.snapshot_path) AS n_before,
           (SELECT count(*) FROM live WHERE live.snapshot_path = n.next_path) AS n_after
    FROM neighbours n WHERE next_path IS NOT NULL)
SELECT snapshot_path, feed, next_path AS next_snapshot_path, n_left, n_before - n_left AS n_kept,
       n_after - (n_before - n_left) AS n_entered
FROM counted"""

FEED_FORECAST_ACCURACY = f"""WITH {_build_completion_ctes('true')},
numbered AS (
    SELECT snapshot_path, row_number() OVER (PARTITION BY feed ORDER BY feed_date, snapshot_path) AS no
    FROM feed_snapshots),
series AS (
    SELECT *, no - row_number() OVER (PARTITION BY feed, trip_id, stop_sequence ORDER BY no) AS series_no
    FROM live JOIN numbered USING (snapshot_path)),
actuals AS (
    SELECT * FROM series SEMI JOIN (SELECT * FROM gone WHERE next_path IS NOT NULL)
    USING (snapshot_path, trip_id, stop_sequence) WHERE trip_id <> ''),
errors AS (
    SELECT feed, trip_id, stop_sequence, series_no, (a.feed_epoch - f.feed_epoch) // 300 * 5 AS lead_min,
           f.actual_arrival_delay::DOUBLE - a.actual_arrival_delay AS error
    FROM actuals a JOIN series f USING (feed, trip_id, stop_sequence, series_no)
    WHERE f.no < a.no AND f.feed_epoch > 0 AND f.feed_epoch < a.feed_epoch)
SELECT feed, lead_min, count(*) AS n_forecasts, count(DISTINCT (trip_id, stop_sequence, series_no)) AS n_actuals,
       avg(error) AS bias_sec, avg(abs(error)) AS mae_sec, median(abs(error)) AS median_abs_error_sec
FROM errors WHERE error IS NOT NULL GROUP BY ALL"""
