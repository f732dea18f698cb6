"""DuckDB SQL equivalents of the trajectory and motion queries."""

from firnflow.queries.campaigns_sql import CHAINS_CTES
from firnflow.queries.inputs_sql import (
    GLACIER,
    SOURCE_ORDER,
    WITH_ANALYSIS,
    WITH_CLEANING,
)

RAW_TRAJECTORIES = f"{WITH_ANALYSIS} SELECT * FROM raw_steps"

LAST_POSITIONS = f"""{WITH_ANALYSIS}
SELECT stake_id, fix_id, fix_date, x, y, z, source_file, n_points, source_order,
    coalesce(source_order < (SELECT max({SOURCE_ORDER}) FROM fixes), false) AS is_stale
FROM starts
JOIN (SELECT stake_id, count(*) AS n_points FROM fixes GROUP BY stake_id) USING (stake_id)
LEFT JOIN (
    SELECT stake_id, last(source_order ORDER BY fix_date, source_order) AS source_order FROM orders GROUP BY stake_id
) USING (stake_id)
"""

CLEAN_TRAJECTORIES = f"{WITH_CLEANING} SELECT * FROM kept"

BUCKETED_TRAJECTORIES = CLEAN_TRAJECTORIES

DISPLACEMENT_SEGMENTS = f"""{WITH_CLEANING}
SELECT stake_id, {GLACIER} AS glacier, date_start, date_end, dt_days, dx, dy, dz,
    speed AS daily_segment_speed, speed * 365 AS annualized_speed
FROM segments
"""

STAKE_SUMMARY = f"{WITH_ANALYSIS} SELECT * FROM summaries"

STAKE_VELOCITY = f"{WITH_CLEANING} SELECT * FROM velocities"

VELOCITY_FALLBACK = f"""{WITH_CLEANING}
SELECT stake_id, glacier,
    CASE WHEN n_segments >= 2 THEN 'GLOBAL' WHEN n_segments = 1 THEN 'LAST'
         WHEN typical.vx IS NOT NULL THEN 'GLACIER' ELSE 'NONE' END AS method,
    coalesce(v.vx, dx / dt_days, typical.vx) AS vx, coalesce(v.vy, dy / dt_days, typical.vy) AS vy
FROM velocities v
LEFT JOIN (SELECT * FROM segments WHERE seq = 2) USING (stake_id)
LEFT JOIN (SELECT glacier, median(vx) AS vx, median(vy) AS vy FROM velocities GROUP BY glacier) typical USING (glacier)
"""

REGRESSION_VELOCITY = f"""{WITH_CLEANING},
centred AS (
    SELECT stake_id, epoch(fix_date) / 86400 - avg(epoch(fix_date) / 86400) OVER stake AS t,
        x - avg(x) OVER stake AS cx, y - avg(y) OVER stake AS cy
    FROM kept WINDOW stake AS (PARTITION BY stake_id)
),
slopes AS (
    SELECT stake_id, count(*) AS n_kept, sum(t * cx) / sum(t * t) AS sx, sum(t * cy) / sum(t * t) AS sy
    FROM centred GROUP BY stake_id HAVING n_kept >= 3
),
fits AS (
    SELECT stake_id, n_kept, sx, sy, sqrt(avg((cx - sx * t) ** 2 + (cy - sy * t) ** 2)) AS scatter
    FROM slopes JOIN centred USING (stake_id) GROUP BY ALL
)
SELECT stake_id, n_kept, if(abs(sx) < 1e-8, 0, sx) AS vx, if(abs(sy) < 1e-8, 0, sy) AS vy,
    if(scatter < 0.005, 0, scatter) AS residual_m
FROM fits
"""

ROBUST_VELOCITY = f"""{WITH_CLEANING}
SELECT stake_id, count(*) AS n_pairs,
    median((b.x - a.x) / (b.fix_date - a.fix_date)) AS vx, median((b.y - a.y) / (b.fix_date - a.fix_date)) AS vy
FROM kept a JOIN kept b USING (stake_id) WHERE a.seq < b.seq GROUP BY stake_id HAVING n_pairs >= 3
"""

SPOT_VELOCITY = f"""{WITH_CLEANING}, {CHAINS_CTES}
SELECT coalesce(root_id, stake_id) AS spot_id, count(DISTINCT stake_id) AS n_stakes,
    last(stake_id ORDER BY fix_date, stake_id) AS latest_stake_id, min(fix_date) AS first_date,
    max(fix_date) AS last_date, count(dt_days) AS n_segments,
    if(n_segments >= 2, sum(dx) / sum(dt_days), NULL) AS vx, if(n_segments >= 2, sum(dy) / sum(dt_days), NULL) AS vy
FROM kept LEFT JOIN segments USING (stake_id, seq) LEFT JOIN chains USING (stake_id) GROUP BY spot_id
"""
