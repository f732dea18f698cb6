"""DuckDB SQL for the final results of the streaming jobs after all input has been processed."""

from firnflow.queries.inputs_sql import (
    GLACIER_GROUP,
    IS_LOST,
    IS_NEW,
    SOURCE_ORDER,
    WITH_CLEANING,
    length,
)
from firnflow.queries.loading_sql import PARSED_CELLS_CTES
from firnflow.queries.publishing_sql import TRAJECTORY_ISSUES
from firnflow.queries.tracks_sql import DISPLACEMENT_SEGMENTS

STREAM_CAMPAIGN_PROGRESS = f"""WITH {PARSED_CELLS_CTES}
SELECT coalesce(campaign, 'unknown') AS campaign, coalesce(phase, 'none') AS phase, count(*) AS n_visits,
    count(*) FILTER (has_measurement) AS n_measurements, count(*) FILTER ({IS_LOST}) AS n_lost,
    count(*) FILTER ({IS_NEW}) AS n_new, max(date) FILTER (has_measurement) AS last_date
FROM (SELECT DISTINCT ON (row_id) * FROM cells WHERE stake_id <> '') GROUP BY ALL
"""

STREAM_LAST_POSITIONS = """
SELECT DISTINCT ON (stake_id) stake_id, fix_id, fix_date, x, y, z,
    min(fix_date) OVER (PARTITION BY stake_id) AS first_date
FROM fixes ORDER BY stake_id, fix_date DESC, fix_id DESC
"""

STREAM_ARRIVAL_LAG = """
WITH arrivals AS (
    SELECT DISTINCT fix_id, make_timestamp(epoch_us(received_at))::DATE AS day, day - fix_date AS lag FROM fixes
)
SELECT date_trunc('week', day)::DATE AS week_start, count(*) AS n_fixes, count(*) FILTER (lag > 30) AS n_late,
    avg(lag) AS mean_lag_days, max(lag) AS max_lag_days
FROM arrivals GROUP BY ALL
"""

STREAM_FIELD_SESSIONS = f"""
WITH gaps AS (
    SELECT *, fix_date - lag(fix_date) OVER (PARTITION BY glacier ORDER BY fix_date) AS gap
    FROM (SELECT DISTINCT fix_id, {GLACIER_GROUP} AS glacier, fix_date FROM fixes)
),
numbered AS (SELECT *, count(*) FILTER (gap > 7) OVER (PARTITION BY glacier ORDER BY fix_date) AS session FROM gaps)
SELECT glacier, min(fix_date) AS first_date, max(fix_date) AS last_date, count(*) AS n_fixes
FROM numbered GROUP BY glacier, session
"""

STREAM_CLEAN_TRAJECTORIES = (
    f"{WITH_CLEANING} SELECT stake_id, fix_date, fix_id, x, y FROM kept"
)

STREAM_TRAJECTORY_ISSUES = TRAJECTORY_ISSUES

STREAM_DISPLACEMENT_SEGMENTS = DISPLACEMENT_SEGMENTS

STREAM_FORECAST_ERRORS = f"""{WITH_CLEANING}
SELECT DISTINCT h.fix_id, stake_id, h.fix_date - s.fix_date AS delta_t_days,
    s.x + vx * delta_t_days - h.x AS err_x_m, s.y + vy * delta_t_days - h.y AS err_y_m,
    {length("err_x_m", "err_y_m")} AS err_dist_m, err_dist_m > 10 AS is_alert
FROM holdout_fixes h JOIN starts s USING (stake_id) JOIN velocities USING (stake_id)
WHERE vx IS NOT NULL AND delta_t_days > 0
"""

STREAM_REFOUND_STAKES = f"""
SELECT DISTINCT note_id, fix_id, stake_id, lost_order, found_order, fix_date
FROM (SELECT *, {SOURCE_ORDER} AS lost_order FROM visit_notes WHERE {IS_LOST}) n
JOIN (SELECT *, {SOURCE_ORDER} AS found_order FROM fixes) f USING (stake_id)
WHERE found_order > lost_order AND abs(epoch_us(f.received_at) - epoch_us(n.received_at)) <= 400 * 86400000000
"""
