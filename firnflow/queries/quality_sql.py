"""DuckDB SQL for the data quality reports."""

from firnflow.queries.inputs_sql import (
    CAMPAIGN,
    WITH_CLEANING,
    apart,
    build_kept_fixes_cte,
    length,
)

FILE_QUALITY = f"""{WITH_CLEANING}
SELECT source_file, count(*) AS n_rows, count(DISTINCT stake_id) AS n_stakes,
    count(*) FILTER (verdict = 'KEPT') AS n_kept, count(*) FILTER (verdict = 'DUPLICATE_DATE') AS n_duplicates,
    count(*) FILTER (verdict = 'OUTLIER') AS n_outliers, count(*) - count(z) AS n_without_height,
    min(fix_date) AS first_date, max(fix_date) AS last_date
FROM judged GROUP BY source_file
"""

COPIED_FILES = """
WITH files AS (
    SELECT source_file, min(received_at) AS arrival, list_sort(list(DISTINCT (stake_id, fix_date, x, y, z))) AS content
    FROM fixes GROUP BY source_file
)
SELECT source_file, first(source_file) OVER (PARTITION BY content ORDER BY arrival, source_file) AS original_file,
    len(content) AS n_fixes
FROM files QUALIFY source_file <> original_file
"""

SAME_DAY_SPREAD = f"""
WITH offsets AS (
    SELECT stake_id, fix_date, {length("x - median(x) OVER day", "y - median(y) OVER day")} AS metres
    FROM (SELECT DISTINCT ON (fix_id) * FROM fixes) WINDOW day AS (PARTITION BY stake_id, fix_date)
)
SELECT stake_id, fix_date, count(*) AS n_fixes, median(metres) AS median_offset_m, max(metres) AS max_offset_m
FROM offsets GROUP BY ALL HAVING n_fixes >= 2
"""

CAMPAIGN_DATE_MISMATCHES = f"""
WITH spans AS (
    SELECT *, {CAMPAIGN} AS campaign,
        make_date(campaign[1:4]::INT, 9, 1) AS opens, make_date(campaign[1:4]::INT + 1, 8, 31) AS closes
    FROM fixes
)
SELECT DISTINCT fix_id, stake_id, fix_date, source_file, campaign,
    fix_date - if(fix_date < opens, opens, closes) AS days_outside
FROM spans WHERE fix_date NOT BETWEEN opens AND closes
"""

HEIGHT_JUMPS = f"""{WITH_CLEANING}
SELECT fix_id, stake_id, fix_date, z, median(z) OVER stake AS median_z, z - median_z AS deviation_m
FROM kept WINDOW stake AS (PARTITION BY stake_id) QUALIFY count(z) OVER stake >= 3 AND abs(deviation_m) > 25
"""

SUSPECT_FIRST_FIXES = f"""{WITH_CLEANING},
later AS MATERIALIZED (SELECT * FROM fixes QUALIFY fix_date > min(fix_date) OVER (PARTITION BY stake_id)),
{build_kept_fixes_cte("later", "kept_later")},
second AS (
    SELECT stake_id, count(*) AS n_kept_without, if(count(*) >= 3, max(fix_date) - min(fix_date), NULL) AS span,
        (arg_max(x, seq) - arg_min(x, seq)) / span AS vx_without,
        (arg_max(y, seq) - arg_min(y, seq)) / span AS vy_without
    FROM kept_later GROUP BY stake_id
)
SELECT stake_id, fix_id AS first_fix_id, fix_date AS first_date, n_segments + 1 AS n_kept,
    n_kept_without, vx_without, vy_without
FROM kept JOIN velocities USING (stake_id) JOIN second USING (stake_id) WHERE seq = 1 AND n_kept_without >= n_kept
"""

SWAPPED_AXIS_FIXES = f"""{WITH_CLEANING}
SELECT DISTINCT o.fix_id, o.stake_id, o.fix_date, k.fix_id AS anchor_fix_id, speed,
    {length("o.y - k.x", "o.x - k.y")} / (o.fix_date - k.fix_date) AS swapped_speed
FROM judged o ASOF JOIN kept k ON k.stake_id = o.stake_id AND k.fix_date < o.fix_date
WHERE verdict = 'OUTLIER' AND swapped_speed <= 5
"""

MISLABELLED_FIXES = f"""{WITH_CLEANING}
SELECT DISTINCT ON (o.fix_id) o.fix_id, o.stake_id, o.fix_date,
    k.stake_id AS likely_stake_id, k.fix_id AS match_fix_id, {apart("o", "k")} AS distance_m
FROM judged o JOIN kept k ON k.x BETWEEN o.x - 3 AND o.x + 3
WHERE o.verdict = 'OUTLIER' AND k.stake_id <> o.stake_id AND abs(k.fix_date - o.fix_date) <= 7 AND distance_m <= 2
ORDER BY o.fix_id, distance_m, k.fix_id
"""
