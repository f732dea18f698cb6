"""DuckDB SQL for the queries that parse raw sheet rows."""

from firnflow.queries.inputs_sql import (
    CAMPAIGN,
    GLACIER,
    IS_LOST,
    IS_NEW,
    PHASE,
    SOURCE_ORDER,
)


def _trim_sql(column: str) -> str:
    return rf"regexp_replace({column}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def _is_blank_sql(column: str) -> str:
    return f"coalesce({_trim_sql(column)}, '') = ''"


def _parse_number_sql(column: str) -> str:
    number_expr = rf"regexp_extract({_trim_sql(column)}, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')"
    return f"if(isfinite(try_cast({number_expr} AS DOUBLE)), try_cast({number_expr} AS DOUBLE), NULL)"


PARSED_CELLS_CTES = f"""
dashed AS (SELECT *, replace({_trim_sql("date_cell")}, '/', '-') AS dashes FROM sheet_rows),
dated AS (
    SELECT *,
        if(regexp_full_match(dashes, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{2}}'),
           dashes[1:6] || if(dashes[7:8] < '50', '20', '19') || dashes[7:8], dashes) AS normalized,
        if(regexp_full_match(normalized, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') AND right(normalized, 4) <> '0000',
           try_strptime(normalized, '%d-%m-%Y')::DATE, NULL) AS date
    FROM dashed
),
cells AS (
    SELECT *, {_trim_sql("stake_cell")} AS stake_id, coalesce({_trim_sql("comment_cell")}, '') AS gps_comment,
        {_parse_number_sql("x_cell")} AS x, {_parse_number_sql("y_cell")} AS y, {_parse_number_sql("z_cell")} AS z,
        {CAMPAIGN} AS campaign, {PHASE} AS phase, {SOURCE_ORDER} AS source_order,
        coalesce(stake_id <> '' AND date IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL, false) AS has_measurement
    FROM dated WHERE sheet_name IN ('Stakes Hurd', 'Stakes Johnsons')
)"""

LOAD_MEASUREMENTS = f"""WITH {PARSED_CELLS_CTES}
SELECT row_id, stake_id, date_cell AS date_raw, x, y, z, date, {GLACIER} AS glacier,
    source_file, campaign, phase, source_order
FROM cells WHERE has_measurement
"""

LOAD_MONITORING_LOG = f"""WITH {PARSED_CELLS_CTES}
SELECT row_id, stake_id, date, source_file, campaign, phase, source_order, gps_comment, has_measurement,
    {IS_LOST} AS is_lost, {IS_NEW} AS is_new
FROM cells WHERE stake_id <> ''
"""

REJECTED_ROWS = f"""WITH {PARSED_CELLS_CTES}
SELECT row_id, source_file, sheet_name, row_index, stake_cell, date_cell, x_cell, y_cell,
    CASE WHEN {_is_blank_sql("stake_cell")} THEN 'no_stake_id'
         WHEN {_is_blank_sql("x_cell")} OR {_is_blank_sql("y_cell")} THEN 'no_position'
         WHEN x IS NULL OR y IS NULL THEN 'bad_coordinate'
         WHEN {_is_blank_sql("date_cell")} THEN 'no_date' ELSE 'bad_date' END AS reason
FROM cells WHERE NOT has_measurement
"""

PARSE_SURVEY_DATES = f"""WITH {PARSED_CELLS_CTES}
SELECT date_cell, normalized, date, count(*) AS n_rows FROM dated WHERE date_cell IS NOT NULL GROUP BY ALL
"""
