"""DuckDB SQL equivalents of the `inference` plans."""

from string import ascii_lowercase, ascii_uppercase

from tillcast.sources.raw_csv_sql import (
    FILES_AND_LINES,
    parse_boolean_sql,
    parse_integer_sql,
    is_missing_sql,
    number,
)

INFERRED_COLUMN_TYPES = f"""
WITH {FILES_AND_LINES}, headings AS (
    SELECT file_id, unnest(header) AS column_name, generate_subscripts(header, 1) AS place
    FROM files
), cells AS (
    SELECT file_id, unnest(f) AS v, generate_subscripts(f, 1) AS place
    FROM lines WHERE len(f) = len(header)
), counted AS (
    SELECT file_id, place, column_name,
        count(*) FILTER (NOT {is_missing_sql("v")}) AS n_values,
        count(*) FILTER ({is_missing_sql("v")}) AS n_missing,
        count({parse_integer_sql("v")}) AS integers, count({number("v")}) AS numbers,
        count({parse_boolean_sql("v")}) AS flags
    FROM headings LEFT JOIN cells USING (file_id, place) GROUP BY ALL
)
SELECT file_id, (place - 1)::INT AS column_pos, column_name,
    CASE n_values WHEN 0 THEN 'empty' WHEN integers THEN 'integer' WHEN numbers THEN 'double'
        WHEN flags THEN 'boolean' ELSE 'string' END AS inferred_type,
    n_values, n_missing
FROM counted
"""

LOADED_COLUMNS = f"""
WITH {FILES_AND_LINES}, matched AS (
    SELECT kind, file_id, column_pos, inferred_type,
        translate(column_name, '{ascii_uppercase}', '{ascii_lowercase}') AS name
    FROM ({INFERRED_COLUMN_TYPES}) JOIN csv_files USING (file_id) WHERE column_name <> ''
    QUALIFY row_number() OVER (PARTITION BY file_id, name ORDER BY column_pos) = 1
), elected AS (
    SELECT kind, name, inferred_type AS column_type FROM matched GROUP BY kind, name, inferred_type
    QUALIFY row_number() OVER (
        PARTITION BY kind, name ORDER BY column_type = 'empty', count(*) DESC,
        list_position(['string', 'double', 'integer', 'boolean'], column_type)) = 1
), loaded AS (
    SELECT kind, name, column_type, file_id, f[column_pos + 1] AS v,
        CASE column_type WHEN 'integer' THEN {parse_integer_sql("v")}::DOUBLE
            WHEN 'double' THEN {number("v")} END AS amount,
        CASE column_type WHEN 'string' THEN true WHEN 'boolean' THEN {parse_boolean_sql("v")} IS NOT NULL
            ELSE amount IS NOT NULL END AS fits
    FROM matched JOIN elected USING (kind, name)
    LEFT JOIN (SELECT file_id, f FROM lines WHERE len(f) = len(header)) USING (file_id)
)
SELECT kind, name AS column_name, column_type, count(DISTINCT file_id) AS n_files,
    count(*) FILTER (NOT {is_missing_sql("v")} AND fits) AS n_loaded,
    count(*) FILTER ({is_missing_sql("v")}) AS n_missing,
    count(*) FILTER (NOT {is_missing_sql("v")} AND NOT fits) AS n_misfit,
    min(amount) AS min_value, max(amount) AS max_value
FROM loaded GROUP BY kind, name, column_type
"""
