"""Batch DuckDB SQL that computes the final result of the streaming job in `conditions`."""

from tillcast.schemas import MEASURES

WEEKLY_MEASURE_GAPS = " UNION ALL ".join(
    f"""SELECT week_date, '{measure}' AS measure, count(*) AS n_stores,
        count(*) - count({measure}) AS n_missing, count(*) FILTER ({measure} < 0) AS n_negative,
        avg({measure}) AS mean_value
    FROM (SELECT DISTINCT * FROM store_weeks) GROUP BY week_date"""
    for measure in MEASURES
)
