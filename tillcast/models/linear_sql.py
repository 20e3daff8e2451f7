"""Ridge regression in DuckDB SQL, by Gauss-Jordan elimination of the normal equations."""

from collections.abc import Sequence


def ridge_models(
    train_table: str,
    feature_cols: Sequence[str],
    group_expr: str = "0",
    alpha: str = "0.05",
) -> str:
    """Build a query returning `train_rows`, `intercept` and `slopes` for each `group_expr` value."""
    n_features = len(feature_cols)
    columns = [*feature_cols, "weekly_sales"]
    covariances = (
        ", ".join(f"covar_pop({a}, {b})" for b in columns) for a in feature_cols
    )
    return f"""
    WITH RECURSIVE moments AS (
        SELECT {group_expr} AS model, count(*) AS train_rows, avg(weekly_sales) AS mean_sales,
            [{", ".join(f"avg({name})" for name in feature_cols)}] AS means,
            [{", ".join(f"min({name}) < max({name})" for name in feature_cols)}, true] AS varies,
            [{", ".join(f"[{row}]" for row in covariances)}] AS covariance
        FROM {train_table} GROUP BY 1
    ), elimination AS (
        SELECT model, 1 AS k, list_transform(covariance, lambda line, i:
            list_transform(line, lambda c, j: if(varies[i] AND varies[j],
                c * if(i = j, 1 + {alpha}, 1), (i = j)::DOUBLE))) AS a
        FROM moments
        UNION ALL
        SELECT model, k + 1, list_transform(a, lambda line, i:
            list_transform(line, lambda c, j:
                if(i = k, c / line[k], c - line[k] * a[k][j] / a[k][k])))
        FROM elimination WHERE k <= {n_features}
    ), solved AS (
        SELECT model, list_transform(a, lambda line: line[-1]) AS slopes
        FROM elimination WHERE k > {n_features}
    )
    SELECT model, train_rows, slopes, mean_sales - list_dot_product(slopes, means) AS intercept
    FROM solved JOIN moments USING (model)
    """


def prediction(feature_cols: Sequence[str]) -> str:
    products = (f"slopes[{i}] * {name}" for i, name in enumerate(feature_cols, 1))
    return f"(intercept + {' + '.join(products)})"


def cv_training_rows(table: str, n_folds: int) -> str:
    """Build SQL for the training rows of `table` per `holdout` fold; holdout -1 keeps all rows."""
    return f"(SELECT *, unnest(range(-1, {n_folds})) AS holdout FROM {table}) WHERE fold <> holdout"
