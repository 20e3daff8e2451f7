"""DuckDB SQL equivalents of the `ingest` plans."""

from tillcast.schemas import MEASURES
from tillcast.sources.raw_csv_sql import (
    FILES_AND_LINES,
    parse_date_sql,
    parse_boolean_sql,
    parse_integer_sql,
    is_missing_sql,
    number,
)

PARSED_HISTORY_LINES = f"""
WITH {FILES_AND_LINES}, placed AS (
    SELECT *, list_transform(['store', 'dept', 'date', 'weekly_sales', 'isholiday'],
        lambda name: list_position(list_transform(header, lambda h: lower(h)), name)) AS p
    FROM lines WHERE kind = 'history'
), parsed AS (
    SELECT file_id, line_no, raw_line,
        {parse_integer_sql("f[p[1]]")} AS store, {parse_integer_sql("f[p[2]]")} AS dept, {parse_date_sql("f[p[3]]")} AS week_date,
        {number("f[p[4]]")} AS weekly_sales, {parse_boolean_sql("f[p[5]]")} AS is_holiday,
        CASE WHEN list_count(p) < 5 THEN 'missing_column'
             WHEN len(f) <> len(header) THEN 'field_count'
             WHEN store IS NULL THEN 'bad_store'
             WHEN dept IS NULL THEN 'bad_dept'
             WHEN week_date IS NULL THEN 'bad_date'
             WHEN weekly_sales IS NULL AND NOT {is_missing_sql("f[p[4]]")} THEN 'bad_sales'
             WHEN is_holiday IS NULL THEN 'bad_holiday' END AS reason
    FROM placed
)"""

VALID_HISTORY_LINES = f"""{PARSED_HISTORY_LINES}
SELECT file_id, store, dept, week_date, weekly_sales, is_holiday FROM parsed WHERE reason IS NULL
"""

REJECTED_HISTORY_LINES = f"""{PARSED_HISTORY_LINES}
SELECT file_id, line_no, reason, raw_line FROM parsed WHERE reason IS NOT NULL
"""

_MEASURE_FIELDS = {name: f"f[{position}]" for position, name in enumerate(MEASURES, 3)}

VALID_CONDITION_LINES = f"""
WITH {FILES_AND_LINES}
SELECT file_id, {parse_integer_sql("f[1]")} AS store, {parse_date_sql("f[2]")} AS week_date,
    {", ".join(f"{number(field)} AS {name}" for name, field in _MEASURE_FIELDS.items())},
    {parse_boolean_sql("f[12]")} AS is_holiday
FROM lines
WHERE kind = 'features' AND len(f) = 12
    AND store IS NOT NULL AND week_date IS NOT NULL AND is_holiday IS NOT NULL
    {" ".join(f"AND ({name} IS NOT NULL OR {is_missing_sql(field)})" for name, field in _MEASURE_FIELDS.items())}
"""

LATEST_STORE_LINES = f"""
WITH {FILES_AND_LINES}
SELECT {parse_integer_sql("f[1]")} AS store, f[2] AS store_type, {parse_integer_sql("f[3]", "INT")} AS store_size,
    file_id
FROM lines
WHERE kind = 'stores' AND len(f) = 3
    AND store IS NOT NULL AND NOT {is_missing_sql("f[2]")} AND store_size IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY store ORDER BY file_id DESC, line_no DESC) = 1
"""
