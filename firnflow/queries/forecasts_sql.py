"""DuckDB SQL for the forecast and forecast error queries."""

from firnflow.queries.inputs_sql import (
    VALIDATION_CTES,
    GLACIER_GROUP,
    RMSE,
    WITH_ANALYSIS,
    WITH_CLEANING,
    build_cleaning_ctes,
    length,
)

PREDICTION_STATUS = f"{WITH_ANALYSIS} SELECT stake_id, prediction_status, prediction_status_detail FROM statuses"

POSITION_FORECAST = f"{WITH_ANALYSIS} SELECT * FROM forecasts"

FORECAST_AS_OF = f"""{WITH_CLEANING},
request_starts AS (
    SELECT DISTINCT ON (request_id) request_id, r.stake_id, target_date, fix_id, fix_date, x, y
    FROM forecast_requests r
    LEFT JOIN fixes f ON f.stake_id = r.stake_id AND fix_date <= coalesce(as_of_date, 'infinity')
    ORDER BY request_id, fix_date DESC, fix_id DESC
),
sums AS (
    SELECT request_id, count(*) AS n, sum(dx) / sum(dt_days) AS vx, sum(dy) / sum(dt_days) AS vy
    FROM request_starts JOIN segments USING (stake_id) WHERE date_end <= fix_date GROUP BY request_id
)
SELECT request_id, fix_id AS start_fix_id, target_date - fix_date AS delta_t_days, coalesce(n, 0) AS n_segments,
    if(n >= 2, vx * delta_t_days, NULL) AS delta_x, if(n >= 2, vy * delta_t_days, NULL) AS delta_y,
    x + delta_x AS x_pred, y + delta_y AS y_pred
FROM request_starts LEFT JOIN sums USING (request_id)
"""

FORECASTS_FROM_REJECTED_FIXES = f"""{WITH_ANALYSIS}
SELECT stake_id, start_fix_id, k.fix_id AS kept_fix_id,
    k.x + vx_est * (target_date - k.fix_date) AS x_alt, k.y + vy_est * (target_date - k.fix_date) AS y_alt,
    {length("x_alt - x_pred", "y_alt - y_pred")} AS shift_m
FROM forecasts JOIN (SELECT DISTINCT ON (stake_id) * FROM kept ORDER BY stake_id, seq DESC) k USING (stake_id)
WHERE prediction_status = 'predicted' AND start_fix_id <> k.fix_id
"""

VALIDATION_DETAILS = f"{WITH_ANALYSIS} SELECT * FROM details"

VALIDATION_SUMMARY = f"""{WITH_ANALYSIS}
SELECT count(*) AS n_stakes, avg(abs(err_x_m)) AS mean_abs_err_x_m, avg(abs(err_y_m)) AS mean_abs_err_y_m,
    avg(err_dist_m) AS mean_err_dist_m, {RMSE} AS rmse_dist_m, median(err_dist_m) AS median_err_dist_m
FROM details HAVING n_stakes > 0
"""

HOLDOUT_EXCLUSIONS = f"""{WITH_ANALYSIS}
SELECT stake_id, s.fix_date AS start_date, o.fix_date AS obs_date,
    CASE WHEN start_date IS NULL THEN 'no_history' WHEN obs_date IS NULL THEN 'not_observed'
         WHEN obs_date <= start_date THEN 'not_later' WHEN n_segments < 2 THEN 'no_velocity'
         ELSE 'validated' END AS outcome
FROM starts s JOIN velocities USING (stake_id) FULL JOIN observations o USING (stake_id)
"""

VALIDATION_BREAKDOWN = f"""{WITH_ANALYSIS},
labelled AS (
    SELECT *, {GLACIER_GROUP} AS ice, coalesce(nullif(prediction_status_detail, ''), 'predicted') AS state
    FROM details JOIN statuses USING (stake_id)
)
SELECT coalesce(ice, 'all') AS glacier, coalesce(state, 'all') AS status, count(*) AS n_stakes,
    avg(err_x_m) AS bias_x_m, avg(err_y_m) AS bias_y_m, median(err_dist_m) AS median_err_dist_m, {RMSE} AS rmse_dist_m
FROM labelled GROUP BY CUBE (ice, state) HAVING n_stakes > 0
"""

WORST_FORECASTS = f"""{WITH_ANALYSIS}
SELECT {GLACIER_GROUP} AS glacier,
    (row_number() OVER (PARTITION BY glacier ORDER BY err_dist_m DESC, stake_id))::INT AS position,
    stake_id, err_dist_m,
    err_dist_m ** 2 / nullif(sum(err_dist_m ** 2) OVER (PARTITION BY glacier), 0) AS squared_error_share
FROM details QUALIFY position <= 20
"""

FORECAST_MODEL_COMPARISON = f"""{WITH_ANALYSIS},
methods AS (
    SELECT stake_id, unnest(['whole_history', 'last_segment', 'segment_mean', 'stationary']) AS method,
        unnest([sum(dx) / sum(dt_days), arg_max(dx / dt_days, seq), avg(dx / dt_days), 0]) AS vx,
        unnest([sum(dy) / sum(dt_days), arg_max(dy / dt_days, seq), avg(dy / dt_days), 0]) AS vy
    FROM segments GROUP BY stake_id
),
errors AS (
    SELECT method, {length("x_start + vx * delta_t_days - x_obs", "y_start + vy * delta_t_days - y_obs")} AS err_dist_m
    FROM details JOIN methods USING (stake_id)
)
SELECT method, count(*) AS n_stakes, avg(err_dist_m) AS mean_err_dist_m, median(err_dist_m) AS median_err_dist_m,
    {RMSE} AS rmse_dist_m
FROM errors GROUP BY method
"""

ROLLING_BACKTEST = f"""{WITH_CLEANING},
errors AS (
    SELECT year(c.fix_date)::INT AS obs_year, c.fix_date - b.fix_date AS ahead, b.fix_date - a.fix_date AS behind,
        {length("b.x + (b.x - a.x) / behind * ahead - c.x", "b.y + (b.y - a.y) / behind * ahead - c.y")} AS err_dist_m
    FROM kept a JOIN kept b USING (stake_id) JOIN kept c USING (stake_id)
    WHERE a.seq = 1 AND b.seq >= 3 AND c.seq = b.seq + 1
)
SELECT obs_year, CASE WHEN ahead <= 120 THEN 'short' WHEN ahead <= 400 THEN 'year' ELSE 'long' END AS horizon,
    count(*) AS n_forecasts, avg(err_dist_m) AS mean_err_m, median(err_dist_m) AS median_err_m, {RMSE} AS rmse_m
FROM errors GROUP BY ALL
"""

SPEED_LIMIT_SWEEP = " UNION ALL ".join(
    f"""(WITH RECURSIVE {build_cleaning_ctes(max_speed=limit)}, {VALIDATION_CTES}
SELECT {limit}::DOUBLE AS max_speed, count(*) FILTER (verdict = 'KEPT') AS n_kept,
    count(*) FILTER (verdict = 'DUPLICATE_DATE') AS n_duplicates, count(*) FILTER (verdict = 'OUTLIER') AS n_outliers,
    (SELECT count(*) FROM details) AS n_validated, (SELECT median(err_dist_m) FROM details) AS median_err_dist_m,
    (SELECT {RMSE} FROM details) AS rmse_dist_m
FROM judged)""" for limit in (0.25, 0.5, 1, 2, 5, 10)
)
