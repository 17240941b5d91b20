"""DuckDB reference SQL for the queries in ``files``."""

from wardline.queries.inputs_sql import (
    HOURS_CTE,
    RECORD_COLUMNS,
    build_activity_cte,
    build_features_cte,
    build_panel_cte,
    build_query,
)
from wardline.schema import FILE_HEADER, RECORD_TYPES

_HEADER_TYPE_VALUES = ", ".join(
    f"('{header}', '{dtype}')"
    for header, dtype in zip(FILE_HEADER, RECORD_TYPES.values())
)
_PIVOT_COLUMNS = ", ".join(
    f"try_cast(max(number) FILTER (heading = '{header}') AS {dtype}) AS {name}"
    for header, (name, dtype) in zip(FILE_HEADER, RECORD_TYPES.items())
)

FILE_CTES = (
    r"""split_files AS (
        SELECT file_path, received_at,
            try_cast(regexp_extract(regexp_extract(file_path, '[^/_]*$'), '^([0-9]{1,18})(\.|$)', 1) AS BIGINT) AS id,
            regexp_split_to_array(regexp_replace(coalesce(body, ''), '^\x{FEFF}', ''), '\r?\n') AS lines,
            string_split(lines[1], '|') AS header
        FROM patient_files)""",
    """judged AS MATERIALIZED (
        SELECT *, CASE WHEN id IS NULL THEN 'bad_name'
            WHEN 'ICULOS' NOT IN header OR list_unique(header) < len(header) THEN 'bad_header' END AS rejection,
            rejection IS NULL AND 'SepsisLabel' IN header AS labelled
        FROM split_files)""",
    """data_lines AS MATERIALIZED (
        SELECT *, string_split(line, '|') AS fields FROM (
            SELECT file_path, id, received_at, labelled, header, unnest(lines) AS line,
                generate_subscripts(lines, 1)::INT AS line_no
            FROM judged WHERE rejection IS NULL)
        WHERE line_no > 1 AND line != '')""",
    rf"""cells AS (
        SELECT *, try_cast(nullif(field, 'NaN') AS DOUBLE) AS number,
            field IN ('', 'NaN') OR coalesce(
                regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(number)
                AND (kind = 'double' OR try_cast(number AS INT) = number), false) AS fits
        FROM (
            SELECT file_path, id, received_at, labelled, line_no, unnest(header) AS heading,
                trim(unnest(fields), ' ') AS field
            FROM data_lines WHERE len(fields) = len(header))
        JOIN (VALUES {_HEADER_TYPE_VALUES}) known(heading, kind) USING (heading))""",
    f"""records AS MATERIALIZED (
        SELECT * FROM (
            SELECT file_path, line_no, id, received_at, labelled, {_PIVOT_COLUMNS}
            FROM cells GROUP BY ALL HAVING bool_and(fits))
        WHERE iculos IS NOT NULL AND (NOT labelled OR sepsislabel IN (0, 1)))""",
)

FILE_FEATURE_CTES = (
    *FILE_CTES,
    "relabelled AS (SELECT * REPLACE (coalesce(sepsislabel, 0) AS sepsislabel) FROM records)",
    build_panel_cte("relabelled", "file_panel", "file_path", "line_no"),
    build_activity_cte("file_panel", "file_activity", "file_path", "line_no"),
    build_features_cte("file_activity", "file_features", "file_path"),
)

VALIDATE_PATIENT_FILES = build_query(
    *FILE_CTES,
    """counted AS (
        SELECT file_path, count(records.line_no) AS good, count(*) - count(records.line_no) AS bad
        FROM data_lines LEFT JOIN records USING (file_path, line_no) GROUP BY file_path)""",
    """SELECT file_path, id,
        coalesce(rejection, CASE WHEN coalesce(good, 0) = 0 THEN 'no_rows' WHEN bad > 0 THEN 'partial' ELSE 'ok' END)
            AS status,
        labelled, coalesce(good, 0) AS good_lines, coalesce(bad, 0) AS bad_lines
    FROM judged LEFT JOIN counted USING (file_path)""",
)

UNION_HOUR_SOURCES = build_query(
    HOURS_CTE,
    *FILE_CTES,
    f"""SELECT 'feed' AS origin, row_id, NULL::VARCHAR AS file_path, NULL::INT AS line_no, id, {RECORD_COLUMNS}
    FROM hours
    UNION ALL SELECT 'file', NULL, file_path, line_no, id, {RECORD_COLUMNS} FROM records""",
)
