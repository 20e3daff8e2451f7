"""DuckDB SQL fragments for parsing the lines and fields of archived CSV files."""


def split_fields_sql(line: str) -> str:
    raw_fields = f"""regexp_extract_all({line} || ',', '((?:"[^"]*"|[^,])*),', 1)"""
    return f"""list_transform({raw_fields}, lambda f: trim(replace(f, '"', ''), ' '))"""


def is_missing_sql(field: str) -> str:
    return f"({field} IN ('', 'NA'))"


def parse_integer_sql(field: str, sql_type: str = "BIGINT") -> str:
    return f"if(regexp_full_match({field}, '[+-]?[0-9]+'), TRY_CAST({field} AS {sql_type}), NULL)"


def number(field: str) -> str:
    is_numeric = rf"regexp_full_match({field}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    value = f"TRY_CAST({field} AS DOUBLE)"
    return f"if({is_numeric} AND isfinite({value}), {value}, NULL)"


def parse_date_sql(field: str) -> str:
    is_iso_format = f"regexp_full_match({field}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
    return f"if({is_iso_format} AND {field} >= '0001', TRY_CAST({field} AS DATE), NULL)"


def parse_boolean_sql(field: str) -> str:
    return f"CASE lower({field}) WHEN 'true' THEN true WHEN 'false' THEN false END"


# Common table expressions: `files` holds each file's header fields and `lines` its data lines.
FILES_AND_LINES = rf"""
texts AS (
    SELECT file_id, kind, list_filter(
        regexp_split_to_array(regexp_replace(csv_text, '^' || chr(65279), ''), '\r\n|\r|\n'),
        lambda line: line <> '') AS all_lines
    FROM csv_files
), files AS (
    SELECT file_id, kind, {split_fields_sql("all_lines[1]")} AS header FROM texts
), numbered AS (
    SELECT file_id, unnest(all_lines) AS raw_line, generate_subscripts(all_lines, 1) AS line_no
    FROM texts
), lines AS (
    SELECT *, {split_fields_sql("raw_line")} AS f FROM numbered JOIN files USING (file_id) WHERE line_no > 1
)"""
