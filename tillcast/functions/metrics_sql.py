"""DuckDB SQL fragments for the forecast ID and error metrics."""

FORECAST_ID = "store || '_' || dept || '_' || strftime(week_date, '%Y-%m-%d')"
WEIGHT = "if(is_holiday::BOOLEAN, 5, 1)"


def rmse(predicted: str) -> str:
    return f"sqrt(avg(pow({predicted} - weekly_sales, 2)))"


def wmae(predicted: str) -> str:
    return f"sum({WEIGHT} * abs({predicted} - weekly_sales)) / sum({WEIGHT})"
