"""Independent DuckDB SQL reference implementations of the encoding and prior-validation queries."""

from tardiline.functions.sql import r_squared
from tardiline.network.sql import EDGE
from tardiline.segments.sql import SEGMENT_CTES

# Must follow the segment CTEs in a WITH clause.
CATEGORY_CTES = f"""
dealt AS (
    SELECT *, target_rate_sec_per_min AS target,
           ((row_number() OVER (ORDER BY {EDGE}, hour, origin_seq, trip_id, segment_no) - 1) % 5)::INT AS fold
    FROM rated WHERE target_rate_sec_per_min IS NOT NULL),
categories AS (
    SELECT trip_id, segment_no,
           unnest(['route_id', 'direction_id', 'origin_stop_id', 'dest_stop_id', 'state']) AS feature,
           unnest([{EDGE}, state]) AS value, fold, target
    FROM dealt),
category_means AS (
    SELECT feature, value, count(*) AS n, avg(target) AS mean_rate, (SELECT avg(target) FROM dealt) AS global_mean
    FROM categories GROUP BY feature, value)"""

TARGET_ENCODING_MAPS = (
    f"WITH {SEGMENT_CTES}, {CATEGORY_CTES} SELECT * FROM category_means"
)

# Matches `target_encoding_oof`, except for the `noisy_encoding` column.
OUT_OF_FOLD_ENCODINGS = f"""WITH {SEGMENT_CTES}, {CATEGORY_CTES}
SELECT trip_id, segment_no, feature, value, fold,
       coalesce(avg(target) OVER other_folds, (SELECT avg(target) FROM dealt)) AS encoding
FROM categories
WINDOW other_folds AS (PARTITION BY feature, value ORDER BY fold
                       RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP)"""

REGRESSION_METRICS = f"""WITH {SEGMENT_CTES},
predicted AS (
    SELECT route_id, rate, median(rate) OVER (PARTITION BY {EDGE}) AS prediction
    FROM segments WHERE rate IS NOT NULL)
SELECT route_id, count(*) AS n, avg(abs(prediction - rate)) AS mae, {r_squared('rate', 'prediction')} AS r2
FROM predicted GROUP BY route_id"""

PRIOR_CV_REPORT = f"""WITH {SEGMENT_CTES},
folded AS (
    SELECT [{EDGE}] AS edge, rate, (dense_rank() OVER (ORDER BY trip_id) - 1) % 5 AS fold
    FROM segments WHERE rate IS NOT NULL),
evidence AS (SELECT edge, rate, held_out AS fold FROM folded JOIN range(5) folds(held_out) ON held_out <> fold),
of_edges AS (SELECT edge, fold, median(rate) AS of_edge FROM evidence GROUP BY ALL),
of_folds AS (SELECT fold, median(rate) AS of_fold FROM evidence GROUP BY ALL),
predicted AS (
    SELECT f.fold, rate, coalesce(of_edge, of_fold) AS prediction
    FROM folded f JOIN of_folds USING (fold)
    LEFT JOIN of_edges e ON e.fold = f.fold AND e.edge IS NOT DISTINCT FROM f.edge
    WHERE (SELECT max(fold) FROM folded) = 4),
metrics AS (
    SELECT avg(abs(prediction - rate)) AS mae, {r_squared('rate', 'prediction')} AS r2
    FROM predicted GROUP BY fold)
SELECT 'edge_prior' AS model_type, (SELECT count(*) FROM folded) AS n_segments,
       avg(mae) AS cv_mae_rate_sec_per_min_mean, stddev_pop(mae) AS cv_mae_rate_sec_per_min_std,
       avg(r2) AS cv_r2_mean, stddev_pop(r2) AS cv_r2_std
FROM metrics"""
