"""DuckDB SQL for the model feature drift report."""

from frostline.plans.inputs_sql import (
    IS_COMPLETE,
    UPLOADED_LOADS,
    USABLE_SHIPMENTS,
    build_query,
)
from frostline.plans.models_sql import NUMERIC_FEATURES
from frostline.schemas import CATEGORY_COLUMNS

_DRIFT_FEATURES = ", ".join(
    [
        f"{{feature: '{name}', value: ({value})::DOUBLE, name: NULL}}"
        for name, value in NUMERIC_FEATURES.items()
    ]
    + [f"{{feature: '{name}', value: NULL, name: {name}}}" for name in CATEGORY_COLUMNS]
)
_BIN = "if(value IS NULL, coalesce('=' || name, 'null'), len([cut FOR cut IN cuts IF cut < value])::VARCHAR) AS bin"

UPLOAD_DRIFT_REPORT = build_query(
    USABLE_SHIPMENTS,
    UPLOADED_LOADS,
    f"past AS (SELECT month(date) AS season, unnest([{_DRIFT_FEATURES}], max_depth := 2) FROM usable)",
    f"""sent AS (
        SELECT strftime(make_timestamp(epoch_us(uploaded_at)), '%Y-%m') AS month, unnest([{_DRIFT_FEATURES}], max_depth := 2)
        FROM uploaded WHERE {IS_COMPLETE})""",
    """scales AS (
        SELECT feature, names, ordered[1] AS lowest, ordered[-1] AS highest,
            [ordered[(step * len(ordered) + 9) // 10] FOR step IN range(1, 10)] AS cuts
        FROM (SELECT feature, list(value ORDER BY value) AS ordered, list(DISTINCT name) AS names
              FROM past GROUP BY 1))""",
    f"past_bins AS (SELECT season, feature, {_BIN}, count(*) AS n FROM past JOIN scales USING (feature) GROUP BY ALL)",
    f"""sent_bins AS (
        SELECT month, feature, {_BIN}, count(*) AS n,
            count(*) FILTER (value < lowest OR value > highest OR NOT list_contains(names, name)) AS unseen
        FROM sent JOIN scales USING (feature) GROUP BY ALL)""",
    """paired AS (
        SELECT month, feature, s.n AS sent_rows, p.n AS past_rows, unseen,
            sum(s.n) OVER own::BIGINT AS uploaded_rows, coalesce(sum(p.n) OVER own, 0)::BIGINT AS season_rows
        FROM sent_bins s FULL JOIN (FROM past_bins JOIN (SELECT DISTINCT month FROM sent) ON season = month[-2:]::INT) p
            USING (month, feature, bin)
        WINDOW own AS (PARTITION BY month, feature))""",
    """SELECT month, feature, uploaded_rows, season_rows, sum((u - h) * ln(u / h)) FILTER (season_rows > 0) AS psi,
        sum(unseen)::BIGINT AS unseen_rows
    FROM (SELECT *, greatest(sent_rows / uploaded_rows, 1e-4) AS u, greatest(past_rows / season_rows, 1e-4) AS h
          FROM paired)
    GROUP BY ALL""",
)
