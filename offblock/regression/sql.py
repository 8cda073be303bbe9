"""DuckDB reference SQL for regression results that need no distribution function, using Gauss-Jordan elimination."""

from __future__ import annotations

from offblock.schemas import DELAY_CAUSE_COLUMNS

_NUM_TERMS = 3 + len(DELAY_CAUSE_COLUMNS)


def _scoring_ctes(fold_expr: str, train_condition: str) -> str:
    """Build CTEs ending in ``scored``, which scores each row with a fit on the folds matching ``train_condition``."""
    elimination_ctes = ", ".join(f"""step{k} AS MATERIALIZED (
    SELECT fold, i, j, IF(i = {k}, 1, -max(v) FILTER (j = {k}) OVER (PARTITION BY fold, i))
           * max(v) FILTER (i = {k}) OVER (PARTITION BY fold, j)
           / max(v) FILTER (i = {k} AND j = {k} AND v > 1e-6) OVER (PARTITION BY fold) + IF(i = {k}, 0, v) AS v
    FROM step{k - 1}
)""" for k in range(1, _NUM_TERMS + 1))
    return f"""
design AS (
    SELECT record_id, {fold_expr} AS fold, arrival_delay,
           [1, departure_delay, distance, {", ".join(f"coalesce({cause}, 0)" for cause in DELAY_CAUSE_COLUMNS)}, arrival_delay] AS x
    FROM flights WHERE cancelled = 0 AND arrival_delay + departure_delay + distance IS NOT NULL
), sums AS (
    SELECT fold AS part, i, j, sum(x[i] * x[j]) AS v
    FROM (SELECT *, unnest(range(1, {_NUM_TERMS + 2})) AS j
          FROM (SELECT *, unnest(range(1, {_NUM_TERMS + 1})) AS i FROM design))
    GROUP BY ALL
), step0 AS (
    SELECT fold, i, j, sum(v) AS v FROM (SELECT DISTINCT fold FROM design) JOIN sums ON {train_condition} GROUP BY fold, i, j
    QUALIFY max(sum(v)) FILTER (i = 1 AND j = 1) OVER (PARTITION BY fold) > {_NUM_TERMS}
), {elimination_ctes}, scored AS (
    SELECT design.*, {" + ".join(f"b[{k}] * x[{k}]" for k in range(1, _NUM_TERMS + 1))} AS predicted,
           arrival_delay - predicted AS residual
    FROM design
    LEFT JOIN (SELECT fold, list(v ORDER BY i) AS b FROM step{_NUM_TERMS} WHERE j > {_NUM_TERMS} GROUP BY fold) USING (fold)
)"""


REGRESSION_RESIDUALS = f"""
WITH {_scoring_ctes("0", "part = fold")}
SELECT record_id, arrival_delay, predicted, residual FROM scored WHERE predicted IS NOT NULL"""

RESIDUALS_BY_PREDICTION = f"""
SELECT (10 * floor(predicted / 10))::BIGINT AS band_start, count(*) AS flights, avg(predicted) AS avg_predicted,
       avg(arrival_delay) AS avg_actual, sqrt(avg(residual ^ 2)) AS rmse, min(residual) AS min_residual,
       max(residual) AS max_residual
FROM ({REGRESSION_RESIDUALS}) GROUP BY band_start"""

REGRESSION_CROSS_VALIDATION = f"""
WITH {_scoring_ctes("month", "part <> fold")}
SELECT fold AS month, (sum(count(*)) OVER () - count(*))::BIGINT AS train_rows, count(*) AS test_rows,
       sqrt(avg(residual ^ 2)) AS rmse, avg(abs(residual)) AS mae,
       1 - avg(residual ^ 2) / nullif(var_pop(arrival_delay), 0) AS r2
FROM scored GROUP BY fold"""
