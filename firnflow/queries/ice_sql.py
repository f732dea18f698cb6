"""DuckDB SQL for the ice flow queries."""

from firnflow.queries.inputs_sql import GLACIER_GROUP, WITH_CLEANING, apart, length

GLACIER_SPEED_BY_SEASON = f"""{WITH_CLEANING}
SELECT {GLACIER_GROUP} AS glacier, year(date_end - INTERVAL 8 MONTH)::INT AS season_year,
    CASE season_year - year(date_start - INTERVAL 8 MONTH)
        WHEN 0 THEN 'summer' WHEN 1 THEN 'winter' ELSE 'multi_year' END AS season,
    count(*) AS n_segments, count(DISTINCT stake_id) AS n_stakes,
    365 * sum(metres) / sum(dt_days) AS mean_speed_m_per_year, median(365 * speed) AS median_speed_m_per_year
FROM segments GROUP BY ALL
"""

SPEED_CHANGES = f"""{WITH_CLEANING}
SELECT stake_id, date_start, date_end, speed, sum(metres) OVER recent / sum(dt_days) OVER recent AS usual_speed
FROM segments WINDOW recent AS (PARTITION BY stake_id ORDER BY seq ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
QUALIFY seq >= 6 AND speed > 0.02 AND speed > 2 * usual_speed
"""

YEARLY_POSITIONS = f"""{WITH_CLEANING},
new_years AS (
    SELECT stake_id, make_date(unnest(generate_series(year(min(fix_date)), year(max(fix_date)))), 1, 1) AS day
    FROM kept GROUP BY stake_id
),
positions AS (
    SELECT n.stake_id, year(day)::INT AS year,
        if(a.seq = b.seq, a.x, a.x + (b.x - a.x) * (day - a.fix_date) / (b.fix_date - a.fix_date)) AS x,
        if(a.seq = b.seq, a.y, a.y + (b.y - a.y) * (day - a.fix_date) / (b.fix_date - a.fix_date)) AS y
    FROM new_years n
    ASOF JOIN kept a ON a.stake_id = n.stake_id AND a.fix_date <= day
    ASOF JOIN kept b ON b.stake_id = n.stake_id AND b.fix_date >= day
)
SELECT *, x - lag(x) OVER stake AS dx_m, y - lag(y) OVER stake AS dy_m
FROM positions WINDOW stake AS (PARTITION BY stake_id ORDER BY year)
"""

HEIGHT_CHANGE_BY_BAND = f"""{WITH_CLEANING}
SELECT {GLACIER_GROUP} AS glacier, floor(z_start / 100)::BIGINT * 100 AS band_m, count(*) AS n_segments,
    count(DISTINCT stake_id) AS n_stakes, 365 * sum(dz) / sum(dt_days) AS dz_m_per_year
FROM segments WHERE abs(dz) <= 25 GROUP BY ALL
"""

CLIPPED_GLACIER_SPEED = f"""{WITH_CLEANING},
passes AS (
    SELECT {GLACIER_GROUP} AS ice, count(*) AS n_stakes, 0 AS n_rounds, list(speed_m_per_year) AS speeds
    FROM velocities WHERE vx IS NOT NULL GROUP BY ice
    UNION ALL
    SELECT ice, n_stakes, n_rounds + 1, [speed FOR speed IN speeds IF abs(speed - mean) <= 3 * spread] AS remaining
    FROM (SELECT *, list_avg(speeds) AS mean, list_stddev_pop(speeds) AS spread FROM passes)
    WHERE spread > 0 AND len(remaining) < len(speeds)
)
SELECT DISTINCT ON (ice) ice AS glacier, n_stakes, len(speeds) AS n_remaining, n_rounds,
    list_avg(speeds) AS mean_speed, list_stddev_pop(speeds) AS std_speed
FROM passes ORDER BY ice, n_rounds DESC
"""

_GRID_CTE = f"""
grid AS MATERIALIZED (
    SELECT floor(x / 250)::BIGINT AS cell_x, floor(y / 250)::BIGINT AS cell_y, count(*) AS n_stakes,
        median(v.vx) AS vx, median(v.vy) AS vy, 365 * {length("median(v.vx)", "median(v.vy)")} AS speed_m_per_year
    FROM velocities v WHERE v.vx IS NOT NULL GROUP BY ALL
)"""

VELOCITY_GRID = f"{WITH_CLEANING}, {_GRID_CTE} SELECT * FROM grid"

TRACE_FLOWLINES = f"""{WITH_CLEANING}, {_GRID_CTE},
paths AS (
    SELECT cell_x, cell_y, 0 AS n_years, (cell_x * 250 + 125)::DOUBLE AS x, (cell_y * 250 + 125)::DOUBLE AS y FROM grid
    UNION ALL
    SELECT p.cell_x, p.cell_y, n_years + 1, x + 365 * vx, y + 365 * vy
    FROM paths p JOIN grid g ON g.cell_x = floor(x / 250) AND g.cell_y = floor(y / 250) WHERE n_years < 50
)
SELECT DISTINCT ON (p.cell_x, p.cell_y) p.cell_x, p.cell_y, n_years, x AS x_end, y AS y_end, vx IS NULL AS left_grid
FROM paths p LEFT JOIN grid g ON g.cell_x = floor(x / 250) AND g.cell_y = floor(y / 250) ORDER BY n_years DESC
"""

NEIGHBOUR_VELOCITY = f"""{WITH_CLEANING},
nearest AS (
    SELECT a.stake_id, b.stake_id AS other, {apart("a", "b")} AS metres,
        1 / greatest(metres, 1) ** 2 AS weight, b.vx, b.vy
    FROM velocities a JOIN velocities b ON b.x BETWEEN a.x - 501 AND a.x + 501
    WHERE a.vx IS NULL AND b.vx IS NOT NULL AND metres <= 500
    QUALIFY row_number() OVER (PARTITION BY a.stake_id ORDER BY metres, other) <= 5
)
SELECT stake_id, count(other)::INT AS n_neighbours, first(other ORDER BY metres, other) AS nearest_stake_id,
    min(metres) AS nearest_distance_m, sum(weight * n.vx) / sum(weight) AS vx, sum(weight * n.vy) / sum(weight) AS vy
FROM velocities v LEFT JOIN nearest n USING (stake_id) WHERE v.vx IS NULL GROUP BY stake_id
"""

STRAIN_RATES = f"""{WITH_CLEANING}
SELECT a.stake_id AS stake_a, b.stake_id AS stake_b, {apart("a", "b")} AS distance_m,
    365 * ((b.vx - a.vx) * (b.x - a.x) + (b.vy - a.vy) * (b.y - a.y)) / distance_m ** 2 AS strain_per_year
FROM velocities a JOIN velocities b ON b.x BETWEEN a.x - 151 AND a.x + 151
WHERE a.vx IS NOT NULL AND b.vx IS NOT NULL AND stake_a < stake_b AND distance_m BETWEEN 20 AND 150
"""

NETWORKS_CTES = f"""
hops AS MATERIALIZED (
    SELECT a.stake_id, b.stake_id AS other
    FROM velocities a JOIN velocities b ON b.x BETWEEN a.x - 151 AND a.x + 151 WHERE {apart("a", "b")} <= 150
),
reach AS (
    SELECT stake_id, stake_id AS source FROM hops GROUP BY stake_id HAVING stake_id = min(other)
    UNION
    SELECT other, source FROM reach JOIN hops USING (stake_id)
),
networks AS (
    SELECT stake_id, min(source) AS network_id, count(*) OVER (PARTITION BY min(source)) AS n_stakes
    FROM reach GROUP BY stake_id
)"""

STAKE_NETWORKS = f"{WITH_CLEANING}, {NETWORKS_CTES} SELECT * FROM networks"
