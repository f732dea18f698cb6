"""DuckDB reference SQL for the archive's contents after each type of update."""

from firnflow.queries.inputs_sql import CAMPAIGN, build_cleaning_ctes

_REVISED_CTES = """
valid AS (
    SELECT * FROM fix_revisions
    WHERE change_kind = 'delete' OR change_kind = 'upsert' AND stake_id IS NOT NULL AND fix_date IS NOT NULL
        AND x IS NOT NULL AND y IS NOT NULL AND source_file IS NOT NULL
),
revised AS MATERIALIZED (
    SELECT DISTINCT fix_id, stake_id, fix_date, x, y, z, source_file, false AS revised
    FROM fixes ANTI JOIN valid USING (fix_id)
    UNION ALL
    SELECT fix_id, stake_id, fix_date, x, y, z, source_file, true
    FROM (SELECT DISTINCT ON (fix_id) * FROM valid ORDER BY fix_id, revised_at DESC, revision_id DESC)
    WHERE change_kind = 'upsert'
)"""

APPLY_FIX_REVISIONS = f"WITH {_REVISED_CTES} SELECT * FROM revised"

REFRESH_VELOCITIES = f"""WITH RECURSIVE {_REVISED_CTES}, {build_cleaning_ctes("revised")},
owners AS (SELECT stake_id, fix_id FROM fixes UNION ALL SELECT stake_id, fix_id FROM revised)
SELECT stake_id, n_segments, last_kept_date, vx, vy,
    stake_id IN (SELECT stake_id FROM owners SEMI JOIN valid USING (fix_id)) AS touched
FROM velocities
"""

PROMOTE_HOLDOUT = f"""
WITH archive AS (
    SELECT DISTINCT ON (fix_id) stake_id, source_file, false AS added FROM fixes
    UNION ALL
    (SELECT DISTINCT ON (stake_id, fix_date, x, y) stake_id, source_file, true
     FROM holdout_fixes ANTI JOIN fixes USING (stake_id, fix_date, x, y) ORDER BY fix_id)
)
SELECT coalesce({CAMPAIGN}, 'unknown') AS campaign, count(*) FILTER (NOT added) AS n_before,
    count(*) FILTER (added) AS n_added, count(DISTINCT stake_id) AS n_stakes
FROM archive GROUP BY ALL
"""
