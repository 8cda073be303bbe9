"""DuckDB SQL equivalents of the monthly series, baseline backtest and seasonal decomposition queries."""

from __future__ import annotations

_POINTS_CTE = """points AS (
    SELECT unique_id, date_trunc('month', ds)::DATE AS ds, year(ds) * 12 + month(ds) AS t, avg(y) AS y
    FROM traffic_history WHERE y IS NOT NULL GROUP BY 1, 2, 3
)"""

MONTHLY_SERIES = """
WITH members AS (
    SELECT month, unnest(['total', 'airline', 'airport', 'route']) AS level,
           unnest(['flights', airline, origin_airport, origin_airport || '-' || destination_airport]) AS unique_id
    FROM flights WHERE month BETWEEN 1 AND 12
)
SELECT level, unique_id, make_date(2015, m, 1) AS ds, (count(*) FILTER (month = m))::DOUBLE AS y,
       IF(m <= 9, 'train', 'test') AS phase
FROM (SELECT *, unnest(range(1, 13)) AS m FROM members) GROUP BY level, unique_id, m"""

BASELINE_BACKTEST = f"""
WITH {_POINTS_CTE}, origins AS (
    SELECT *, avg(y) OVER so_far AS mean, first(y) OVER so_far AS first_y, first(t) OVER so_far AS first_t
    FROM points WINDOW so_far AS (PARTITION BY unique_id ORDER BY t)
), cases AS (
    SELECT o.unique_id, target.y AS actual, unnest(['naive', 'seasonal_naive', 'mean', 'drift']) AS model,
           unnest([o.y, earlier.y, mean, first_y + (o.y - first_y) * (target.t - first_t) / (o.t - first_t)])
               AS forecast
    FROM origins o
    JOIN points target ON target.unique_id = o.unique_id AND target.t - o.t BETWEEN 1 AND 3
    JOIN points earlier ON earlier.unique_id = o.unique_id AND earlier.t = target.t - 12
), scores AS (
    SELECT unique_id, model, count(*) AS cases,
           IF(avg(abs(actual - forecast)) < 1e-9, 0, avg(abs(actual - forecast))) AS mae,
           mae <= min(mae) OVER (PARTITION BY unique_id) + 1e-9 AS contends
    FROM cases GROUP BY unique_id, model
)
SELECT unique_id, model, cases, mae, model = min(model) FILTER (contends) OVER (PARTITION BY unique_id) AS is_best
FROM scores"""

SEASONAL_DECOMPOSITION = f"""
WITH {_POINTS_CTE}, trended AS (
    SELECT own.unique_id, own.ds, own.y,
           IF(count(*) = 13, sum(near.y / IF(abs(near.t - own.t) = 6, 24, 12)), NULL) AS trend
    FROM points own JOIN points near ON near.unique_id = own.unique_id AND abs(near.t - own.t) <= 6
    GROUP BY own.unique_id, own.ds, own.y
), effects AS (
    SELECT unique_id, month(ds) AS m, avg(y - trend) AS effect,
           IF(count(effect) OVER series = 12, effect - avg(effect) OVER series, NULL) AS seasonal
    FROM trended GROUP BY unique_id, m WINDOW series AS (PARTITION BY unique_id)
)
SELECT trended.*, seasonal, y - trend - seasonal AS remainder
FROM trended JOIN effects ON effects.unique_id = trended.unique_id AND m = month(ds)"""
