"""CTEs and SQL expressions shared across the DuckDB queries."""

_CAMPAIGN_CODE = "nullif(regexp_extract(source_file, '[Ss][Tt][Aa][Kk][Ee][Ss]([0-9]{4}[A-Za-z]?)', 1), '')"

CAMPAIGN = f"('20' || {_CAMPAIGN_CODE}[1:2] || '-20' || {_CAMPAIGN_CODE}[3:4])"
PHASE = f"nullif(lower({_CAMPAIGN_CODE}[5:5]), '')"
SOURCE_ORDER = f"((2000 + {_CAMPAIGN_CODE}[1:2]::BIGINT) * 10 + CASE {PHASE} WHEN 'a' THEN 1 WHEN 'b' THEN 2 ELSE 0 END)"
GLACIER = "CASE left(stake_id, 2) WHEN 'EH' THEN 'hurd' WHEN 'EJ' THEN 'johnson' END"
GLACIER_GROUP = f"coalesce({GLACIER}, 'unknown')"
IS_LOST = "coalesce(contains(upper(gps_comment), 'ESTACA PERDIDA'), false)"
IS_NEW = "coalesce(contains(upper(gps_comment), 'ESTACA NUEVA'), false)"


def length(dx: str, dy: str) -> str:
    """Return SQL for the length of a horizontal vector."""
    return f"sqrt(({dx}) * ({dx}) + ({dy}) * ({dy}))"


def apart(left_alias: str, right_alias: str) -> str:
    """Return SQL for the horizontal distance between two rows with ``x`` and ``y`` columns."""
    return length(
        f"{right_alias}.x - {left_alias}.x", f"{right_alias}.y - {left_alias}.y"
    )


def round_half_even_sql(value: str, decimals: int) -> str:
    """Return SQL that rounds to ``decimals`` places by scaling, rounding half to even and scaling back."""
    return f"(round_even(({value}) * 1e{decimals}, 0) / 1e{decimals} + 0.0)"


def build_kept_fixes_cte(source: str, name: str, max_speed: float = 5) -> str:
    """Build a recursive CTE called ``name`` that selects the fixes kept by cleaning.

    Starting from each stake's first fix, each step selects the earliest fix on a later date
    whose implied speed does not exceed ``max_speed``.
    """
    return f"""
{name} AS (
    (SELECT DISTINCT ON (stake_id) stake_id, 1::BIGINT AS seq, fix_id, fix_date, x, y, z
     FROM {source} ORDER BY stake_id, fix_date, fix_id)
    UNION ALL
    SELECT f.stake_id, k.seq + 1, f.fix_id, f.fix_date, f.x, f.y, f.z
    FROM {name} k JOIN {source} f ON f.stake_id = k.stake_id AND f.fix_date > k.fix_date
    WHERE {apart("k", "f")} / (f.fix_date - k.fix_date) <= {max_speed}
    QUALIFY row_number() OVER (PARTITION BY f.stake_id ORDER BY f.fix_date, f.fix_id) = 1
)"""


def build_cleaning_ctes(source: str = "fixes", max_speed: float = 5) -> str:
    """Build the ``kept``, ``judged``, ``segments``, ``velocities`` and ``starts`` CTEs from a table of fixes."""
    return f"""{build_kept_fixes_cte(source, "kept", max_speed)},
judged AS (
    SELECT f.*, {apart("anchor", "f")} / (f.fix_date - anchor.fix_date) AS speed,
        CASE WHEN own.fix_id IS NULL OR f.fix_id < own.fix_id THEN 'OUTLIER'
             WHEN f.fix_id = own.fix_id AND row_number() OVER (PARTITION BY f.fix_id) = 1 THEN 'KEPT'
             ELSE 'DUPLICATE_DATE' END AS verdict
    FROM {source} f
    LEFT JOIN kept own ON own.stake_id = f.stake_id AND own.fix_date = f.fix_date
    ASOF LEFT JOIN kept anchor ON anchor.stake_id = f.stake_id AND anchor.fix_date < f.fix_date
),
segments AS (
    SELECT stake_id, b.seq, a.fix_date AS date_start, b.fix_date AS date_end, a.z AS z_start,
        (b.fix_date - a.fix_date)::DOUBLE AS dt_days, b.x - a.x AS dx, b.y - a.y AS dy, b.z - a.z AS dz,
        {apart("a", "b")} AS metres, metres / dt_days AS speed
    FROM kept a JOIN kept b USING (stake_id) WHERE b.seq = a.seq + 1
),
velocities AS (
    SELECT stake_id, {GLACIER} AS glacier, max(seq) - 1 AS n_segments, max(fix_date) AS last_kept_date,
        arg_max(kept.x, seq) AS x, arg_max(kept.y, seq) AS y,
        if(n_segments >= 2, (arg_max(kept.x, seq) - arg_min(kept.x, seq)) / (last_kept_date - min(fix_date)), NULL)
            AS vx,
        if(n_segments >= 2, (arg_max(kept.y, seq) - arg_min(kept.y, seq)) / (last_kept_date - min(fix_date)), NULL)
            AS vy,
        365 * {length("vx", "vy")} AS speed_m_per_year
    FROM kept GROUP BY stake_id
),
starts AS (SELECT DISTINCT ON (stake_id) * FROM {source} ORDER BY stake_id, fix_date DESC, fix_id DESC)"""


SUMMARIES_CTES = f"""
raw_steps AS (
    SELECT stake_id, row_number() OVER survey AS seq, fix_id, fix_date,
        fix_date - lag(fix_date) OVER survey AS step_days,
        {length("x - lag(x) OVER survey", "y - lag(y) OVER survey")} AS step_m,
        coalesce(step_days > 0 AND step_m / step_days > 5, false) AS too_fast
    FROM fixes WINDOW survey AS (PARTITION BY stake_id ORDER BY fix_date, fix_id)
),
summaries AS (
    SELECT stake_id, {GLACIER} AS glacier, n_points, coalesce(n, 0) AS valid_segments, first_date,
        if(n_points > 1, latest, NULL) AS last_date, dt::BIGINT AS dt_days,
        dx AS total_dx_m, dy AS total_dy_m, dz AS total_dz_m,
        {round_half_even_sql(f"nullif({length('dx', 'dy')} / dt * 365, 0)", 2)} AS mean_speed_m_per_year,
        if(n >= 2, dx / dt, NULL) AS historic_vx_m_per_day, if(n >= 2, dy / dt, NULL) AS historic_vy_m_per_day,
        has_outlier_value
    FROM (
        SELECT stake_id, count(*) AS n_points, min(fix_date) AS first_date, max(fix_date) AS latest,
            bool_or(too_fast) AS has_outlier_value
        FROM raw_steps GROUP BY stake_id
    ) LEFT JOIN (
        SELECT stake_id, count(*) AS n, sum(dt_days) AS dt, sum(dx ORDER BY seq) AS dx, sum(dy ORDER BY seq) AS dy,
            coalesce(sum(dz ORDER BY seq), 0) AS dz
        FROM segments GROUP BY stake_id
    ) USING (stake_id)
)"""

FORECASTS_CTES = f"""
orders AS (SELECT stake_id, fix_date, {SOURCE_ORDER} AS source_order FROM fixes WHERE source_order IS NOT NULL),
reasons AS (
    SELECT stake_id,
        CASE WHEN lost_order >= source_order THEN 'lost'
             WHEN source_order < (SELECT max(source_order) FROM orders) THEN 'not anymore monitored'
             WHEN n_segments < 2 THEN 'single measurement' ELSE '' END AS prediction_status_detail
    FROM velocities
    LEFT JOIN (
        SELECT DISTINCT ON (stake_id) stake_id, source_order FROM orders ORDER BY fix_date DESC, source_order DESC
    ) USING (stake_id)
    LEFT JOIN (
        SELECT stake_id, min({SOURCE_ORDER}) AS lost_order FROM visit_notes WHERE {IS_LOST} GROUP BY stake_id
    ) USING (stake_id)
),
statuses AS (SELECT *, if(prediction_status_detail = '', 'predicted', 'unpredicted') AS prediction_status FROM reasons),
forecasts AS (
    SELECT stake_id, s.fix_id AS start_fix_id, s.fix_date AS date, DATE '2025-12-20' AS target_date,
        target_date - s.fix_date AS delta_t_days, s.x, s.y,
        if(prediction_status = 'predicted', s.x + vx * delta_t_days, NULL) AS x_pred,
        if(prediction_status = 'predicted', s.y + vy * delta_t_days, NULL) AS y_pred,
        x_pred - s.x AS delta_x, y_pred - s.y AS delta_y, vx AS vx_est, vy AS vy_est,
        prediction_status, prediction_status_detail
    FROM starts s JOIN velocities USING (stake_id) JOIN statuses USING (stake_id)
)"""

VALIDATION_CTES = f"""
observations AS (SELECT DISTINCT ON (stake_id) * FROM holdout_fixes ORDER BY stake_id, fix_date, fix_id),
details AS (
    SELECT stake_id, s.fix_date AS start_date, o.fix_date AS obs_date, obs_date - start_date AS delta_t_days,
        s.x AS x_start, s.y AS y_start, o.x AS x_obs, o.y AS y_obs, vx AS vx_est, vy AS vy_est,
        s.x + vx * delta_t_days AS x_pred, s.y + vy * delta_t_days AS y_pred,
        x_pred - o.x AS err_x_m, y_pred - o.y AS err_y_m, {length("err_x_m", "err_y_m")} AS err_dist_m
    FROM starts s JOIN observations o USING (stake_id) JOIN velocities USING (stake_id)
    WHERE o.fix_date > s.fix_date AND vx IS NOT NULL
)"""

RMSE = "sqrt(avg(err_dist_m * err_dist_m))"

WITH_CLEANING = f"WITH RECURSIVE {build_cleaning_ctes()}"
ANALYSIS_CTES = (
    f"{build_cleaning_ctes()}, {SUMMARIES_CTES}, {FORECASTS_CTES}, {VALIDATION_CTES}"
)
WITH_ANALYSIS = f"WITH RECURSIVE {ANALYSIS_CTES}"
