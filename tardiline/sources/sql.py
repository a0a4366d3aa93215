"""Independent DuckDB SQL implementations of the landing-area queries that need no archive extraction."""

_ARCHIVES_CTE = r"""
named AS (
    SELECT file_path, octet_length(file_bytes) AS size_bytes, split_part(file_path, '/', 1) AS kind,
           CASE WHEN file_path LIKE 'realtime/%'
                THEN regexp_extract(file_path, '^realtime/([a-z0-9]+)-TripUpdates-(\d{4}-\d\d-\d\d)\.zip$',
                                    ['feed', 'day'])
                ELSE regexp_extract(file_path, '^schedule/GTFS-([a-z0-9]+)-(\d{4}-\d\d-\d\d)\.zip$',
                                    ['feed', 'day']) END AS parts
    FROM raw_files),
archives AS (
    SELECT file_path, kind, parts.feed AS feed, try_cast(parts.day AS DATE) AS feed_date, size_bytes
    FROM named WHERE try_cast(parts.day AS DATE) >= DATE '0001-01-01')"""

ARCHIVE_LISTING = f"""WITH {_ARCHIVES_CTE}
SELECT *, (row_number() OVER (PARTITION BY kind, feed ORDER BY feed_date))::INT AS archive_no FROM archives"""

ARCHIVE_BACKFILL_PLAN = f"""WITH {_ARCHIVES_CTE},
wanted AS (
    SELECT feed, kind, day::DATE AS feed_date, format(template, feed, day::DATE) AS file_path
    FROM (SELECT DISTINCT feed FROM archives),
         (VALUES ('realtime', 'realtime/{{}}-TripUpdates-{{}}.zip'),
                 ('schedule', 'schedule/GTFS-{{}}-{{}}.zip')) kinds(kind, template),
         generate_series(DATE '2023-10-26', DATE '2024-05-07', INTERVAL 1 DAY) days(day)),
checked AS (
    SELECT *, CASE WHEN file_path IN (SELECT file_path FROM archives) THEN 'present' ELSE 'missing' END AS status
    FROM wanted)
SELECT *, count(*) OVER (PARTITION BY feed, kind, status) AS status_total FROM checked"""
