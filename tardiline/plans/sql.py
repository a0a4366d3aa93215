"""Independent DuckDB SQL implementations of the main outputs of jobs that take tables as input."""

from tardiline.segments.sql import SEGMENT_CTES
from tardiline.warehouse.sql import FACTS_CTES, LATEST_REPORTS_CTES, WINTER_CTES

CLEAN_DELAY_HISTORY = (
    f"WITH {WINTER_CTES} SELECT trip_id, stop_id, delay, date, hod FROM winter"
)

DAILY_DELAY_FACTS = f"WITH {WINTER_CTES}, {FACTS_CTES} SELECT * FROM facts"

EDGE_RATE_BASELINE = f"WITH {SEGMENT_CTES} SELECT * FROM edge_rates"

RUN_ADHERENCE = f"""WITH {WINTER_CTES}, {LATEST_REPORTS_CTES},
observed AS (
    SELECT feed_date, trip_id, count(*) AS n_observed, sum(n)::BIGINT AS n_reports,
           first(actual_departure_delay ORDER BY stop_sequence) AS start_delay,
           last(actual_arrival_delay ORDER BY stop_sequence) AS end_delay
    FROM latest GROUP BY ALL),
first_trips AS (
    SELECT * FROM daily_trips
    QUALIFY row_number() OVER (PARTITION BY feed_date, trip_id ORDER BY route_id, direction_id) = 1)
SELECT feed_date AS service_date, trip_id, route_id, direction_id, n_calls, coalesce(n_observed, 0) AS n_observed,
       coalesce(n_reports, 0) AS n_reports, start_delay, end_delay
FROM runs LEFT JOIN first_trips USING (feed_date, trip_id) LEFT JOIN observed USING (feed_date, trip_id)"""
