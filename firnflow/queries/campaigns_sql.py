"""DuckDB reference SQL for the campaign and stake network queries."""

from firnflow.queries.inputs_sql import (
    CAMPAIGN,
    GLACIER_GROUP,
    IS_LOST,
    IS_NEW,
    PHASE,
    SOURCE_ORDER,
    WITH_ANALYSIS,
)

VISITS_CTES = f"""
visits AS (SELECT stake_id, {CAMPAIGN} AS campaign, count(*) AS n FROM fixes WHERE campaign IS NOT NULL GROUP BY ALL),
campaigns AS (SELECT campaign, row_number() OVER (ORDER BY campaign) AS place FROM visits GROUP BY campaign),
recent AS (SELECT campaign FROM campaigns ORDER BY campaign DESC LIMIT 2),
recent_stakes AS (SELECT stake_id FROM visits JOIN recent USING (campaign) GROUP BY stake_id HAVING count(*) = 2)"""

FILE_CAMPAIGNS = f"""
SELECT source_file, {CAMPAIGN} AS campaign, {PHASE} AS phase, {SOURCE_ORDER} AS source_order, count(*) AS n_rows
FROM fixes GROUP BY source_file
"""

RECENT_CAMPAIGN_COVERAGE = f"""WITH {VISITS_CTES}
SELECT (SELECT coalesce(list(campaign ORDER BY campaign), []) FROM campaigns) AS campaigns,
    (SELECT coalesce(list(campaign ORDER BY campaign), []) FROM recent) AS recent_campaigns,
    (SELECT count(*) FROM recent_stakes) AS stakes_with_recent_campaigns
"""

CAMPAIGN_GAPS = f"""WITH {VISITS_CTES},
returns AS (
    SELECT stake_id, place AS back, lag(place) OVER (PARTITION BY stake_id ORDER BY place) AS gone
    FROM visits JOIN campaigns USING (campaign)
)
SELECT stake_id, min(campaign) AS first_missed, max(campaign) AS last_missed, count(*) AS n_missed
FROM returns JOIN campaigns ON place > gone AND place < back GROUP BY stake_id, back
"""

NETWORK_TURNOVER = f"""WITH {VISITS_CTES},
reports AS (
    SELECT {CAMPAIGN} AS campaign, count(DISTINCT stake_id) FILTER ({IS_NEW}) AS n_new,
        count(DISTINCT stake_id) FILTER ({IS_LOST}) AS n_lost
    FROM visit_notes WHERE campaign IS NOT NULL GROUP BY ALL
),
timeline AS (
    SELECT campaign, lag(campaign) OVER (ORDER BY campaign) AS just_before
    FROM (SELECT campaign FROM campaigns UNION SELECT campaign FROM reports)
),
seen AS (SELECT *, lag(campaign) OVER (PARTITION BY stake_id ORDER BY campaign) AS last_seen FROM visits)
SELECT campaign, count(stake_id) AS n_measured, count(stake_id) FILTER (last_seen IS NULL) AS n_first,
    count(*) FILTER (last_seen = just_before) AS n_retained, count(*) FILTER (last_seen < just_before) AS n_returned,
    coalesce(max(n_new), 0) AS n_reported_new, coalesce(max(n_lost), 0) AS n_reported_lost
FROM timeline LEFT JOIN seen USING (campaign) LEFT JOIN reports USING (campaign) GROUP BY campaign
"""

STAKE_SURVIVAL = f"""{WITH_ANALYSIS}, {VISITS_CTES},
ages AS (SELECT stake_id, 1 + max(campaign[1:4]::INT) - min(campaign[1:4]::INT) AS age FROM visits GROUP BY stake_id),
risks AS (
    SELECT {GLACIER_GROUP} AS glacier, age,
        (sum(count(*)) OVER (PARTITION BY glacier ORDER BY age DESC))::BIGINT AS n_at_risk,
        count(*) FILTER (prediction_status_detail = 'lost') AS n_lost
    FROM ages JOIN statuses USING (stake_id) GROUP BY glacier, age
)
SELECT *, product(1 - n_lost / n_at_risk) OVER (PARTITION BY glacier ORDER BY age) AS survival FROM risks
"""

FIRST_LOST_REPORTS = f"""
SELECT stake_id, note_id, {SOURCE_ORDER} AS source_order, visit_date, source_file, gps_comment,
    count(DISTINCT note_id) OVER (PARTITION BY stake_id) AS n_reports
FROM visit_notes WHERE {IS_LOST}
QUALIFY row_number() OVER (PARTITION BY stake_id ORDER BY source_order NULLS LAST, visit_date NULLS LAST, note_id) = 1
"""

CHAINS_CTES = rf"""
links AS (
    SELECT DISTINCT ON (stake_id) stake_id,
        regexp_extract(gps_comment, '(?i)sustituye a ([\pL\p{{Nd}}]+)', 1) AS predecessor_id
    FROM visit_notes WHERE {IS_NEW} AND predecessor_id <> '' ORDER BY stake_id, note_id
),
walks AS (
    SELECT stake_id, predecessor_id AS reached, [stake_id] AS passed FROM links
    UNION ALL
    SELECT w.stake_id, l.predecessor_id, list_append(passed, reached)
    FROM walks w JOIN links l ON l.stake_id = reached WHERE NOT list_contains(passed, reached)
),
chains AS (
    SELECT stake_id, predecessor_id, reached AS root_id, len(passed) AS depth, reached IS NULL AS has_loop
    FROM links LEFT JOIN (SELECT * FROM walks WHERE reached NOT IN (SELECT stake_id FROM links)) USING (stake_id)
)"""

REPLACEMENT_CHAINS = f"WITH RECURSIVE {CHAINS_CTES} SELECT * FROM chains"
