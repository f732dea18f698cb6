"""DuckDB SQL for the published tables, map layer features and run report."""

from firnflow.queries.campaigns_sql import VISITS_CTES
from firnflow.queries.inputs_sql import (
    CAMPAIGN,
    GLACIER,
    RMSE,
    WITH_ANALYSIS,
    WITH_CLEANING,
    round_half_even_sql,
)


def _round_columns_sql(decimals: int, *columns: str) -> str:
    return ", ".join(
        f"{round_half_even_sql(column, decimals)} AS {column}" for column in columns
    )


TRAJECTORY_ISSUES = f"""{WITH_CLEANING}
SELECT stake_id, verdict AS issue_type, fix_date AS date,
    if(verdict = 'OUTLIER', printf('%.2f m/day', speed), 'zero time difference') AS details
FROM judged WHERE verdict <> 'KEPT'
UNION ALL
SELECT stake_id, 'ONLY_ONE_POINT', min(fix_date), 'single measurement' FROM fixes GROUP BY stake_id HAVING count(*) = 1
"""

CAMPAIGN_SUMMARY = f"""WITH {VISITS_CTES},
grid AS (
    SELECT stake_id, unnest((SELECT list(campaign) FROM campaigns)) AS campaign
    FROM (SELECT DISTINCT stake_id FROM fixes)
)
SELECT stake_id, campaign, coalesce(n, 0) AS n_measurements,
    CASE WHEN n IS NULL THEN 'NO_DATA' WHEN n = 1 THEN 'ONE_MEASUREMENT' ELSE 'MULTIPLE_MEASUREMENTS' END AS status
FROM grid LEFT JOIN visits USING (stake_id, campaign)
"""

EXPORT_DISPLACEMENTS = f"""{WITH_CLEANING}
SELECT stake_id, {GLACIER} AS glacier, date_start, date_end, dt_days::BIGINT AS dt_days,
    {_round_columns_sql(5, "dx", "dy", "dz")}, {round_half_even_sql("speed", 5)} AS daily_segment_speed
FROM segments
"""

EXPORT_STAKE_HISTORY = f"""{WITH_ANALYSIS}
SELECT * REPLACE (
    {_round_columns_sql(3, "total_dx_m", "total_dy_m")},
    {_round_columns_sql(5, "total_dz_m", "historic_vx_m_per_day", "historic_vy_m_per_day")}
) FROM summaries
"""

EXPORT_PREDICTIONS = f"""{WITH_ANALYSIS}
SELECT stake_id, date, target_date, delta_t_days, {_round_columns_sql(3, "x", "y", "x_pred", "y_pred", "delta_x", "delta_y")},
    prediction_status, prediction_status_detail
FROM forecasts
"""

EXPORT_VALIDATION = f"""{WITH_ANALYSIS}
SELECT stake_id, start_date, obs_date, delta_t_days,
    {_round_columns_sql(3, "x_start", "y_start", "x_obs", "y_obs", "x_pred", "y_pred", "err_x_m", "err_y_m", "err_dist_m")}
FROM details
"""

EXPORT_MAP_LAYERS = f"""{WITH_ANALYSIS},
features (layer, stake_id, geometry_type, n_vertices, x_first, y_first, x_last, y_last) AS (
    SELECT 'historic', stake_id, 'LINESTRING', count(*),
        arg_min(x, seq), arg_min(y, seq), arg_max(x, seq), arg_max(y, seq)
    FROM kept JOIN statuses USING (stake_id) WHERE prediction_status = 'predicted' GROUP BY stake_id
    UNION ALL
    SELECT 'predictions', stake_id, 'LINESTRING', 2, x, y, x_pred, y_pred FROM forecasts WHERE x_pred IS NOT NULL
    UNION ALL
    SELECT 'unpredicted_points', stake_id, 'POINT', 1, x, y, x, y FROM forecasts WHERE x_pred IS NULL
    UNION ALL
    SELECT 'validation', stake_id, 'LINESTRING', 2, x_pred, y_pred, x_obs, y_obs FROM details
)
SELECT *, 'EPSG:32720' AS crs FROM features
"""

GIS_LAYER_CATALOG = f"""{WITH_ANALYSIS},
vertices (layer, stake_id, x, y) AS (
    SELECT 'historic', stake_id, x, y FROM kept JOIN statuses USING (stake_id) WHERE prediction_status = 'predicted'
    UNION ALL
    SELECT 'predictions', stake_id, unnest([x, x_pred]), unnest([y, y_pred]) FROM forecasts WHERE x_pred IS NOT NULL
    UNION ALL
    SELECT 'unpredicted_points', stake_id, x, y FROM forecasts WHERE x_pred IS NULL
    UNION ALL
    SELECT 'validation', stake_id, unnest([x_pred, x_obs]), unnest([y_pred, y_obs]) FROM details
)
SELECT layer, 'WKB' AS encoding, if(layer = 'unpredicted_points', 'Point', 'LineString') AS geometry_type,
    'EPSG:32720' AS crs, count(DISTINCT stake_id) AS n_features,
    min(x) AS x_min, min(y) AS y_min, max(x) AS x_max, max(y) AS y_max
FROM vertices GROUP BY layer
"""

PUBLISH_EDITIONS = f"""{WITH_ANALYSIS},
outputs (kind, output_name, n, has_target) AS (
    SELECT 'table', 'displacements_list', count(*), false FROM segments
    UNION ALL SELECT 'table', 'trajectory_issues', count(*), false
        FROM judged JOIN summaries USING (stake_id) WHERE verdict <> 'KEPT' OR n_points = 1
    UNION ALL SELECT 'table', 'stake_historic', count(*), false FROM summaries
    UNION ALL SELECT 'table', 'campaign_summary', count(DISTINCT stake_id) * count(DISTINCT {CAMPAIGN}), false
        FROM fixes
    UNION ALL SELECT 'table', 'predictions', count(*), true FROM forecasts
    UNION ALL SELECT 'table', 'validation_summary', least(count(*), 1), false FROM details
    UNION ALL SELECT 'table', 'validation_details', count(*), false FROM details
    UNION ALL SELECT 'layer', 'historic', count(x_pred), false FROM forecasts
    UNION ALL SELECT 'layer', 'predictions', count(x_pred), true FROM forecasts
    UNION ALL SELECT 'layer', 'unpredicted_points', count(*) - count(x_pred), true FROM forecasts
    UNION ALL SELECT 'layer', 'validation', count(*), false FROM details
)
SELECT stage::INT AS stage, kind, output_name,
    if(stage = 1 OR (stage = 4 AND output_name LIKE 'validation%'), 0, n) AS n_rows,
    if(has_target AND n_rows > 0, if(stage = 4, DATE '2026-12-20', DATE '2025-12-20'), NULL) AS target_date
FROM outputs, range(1, 5) AS stages(stage)
"""

ARCHIVE_RUN = f"""{WITH_ANALYSIS}, {VISITS_CTES}
SELECT (SELECT count(*) FROM summaries) AS n_stakes,
    (SELECT coalesce(list(campaign ORDER BY campaign), []) FROM recent) AS recent_campaigns,
    (SELECT count(*) FROM recent_stakes) AS n_recent_stakes,
    (SELECT count(*) FROM summaries WHERE n_points = 1) AS n_single_point,
    (SELECT count(DISTINCT stake_id) FROM judged WHERE verdict = 'OUTLIER') AS n_outlier_stakes,
    (SELECT count(*) FROM segments) AS n_segments,
    (SELECT count(*) FROM statuses WHERE prediction_status = 'predicted') AS n_predicted,
    (SELECT count(*) FROM details) AS n_validated,
    (SELECT {round_half_even_sql(RMSE, 4)} FROM details) AS rmse_dist_m
"""
