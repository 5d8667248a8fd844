"""DuckDB reference queries for Shapley values, top prediction drivers and feature importance."""

from frostline.plans.inputs_sql import UPLOADED_LOADS, USABLE_SHIPMENTS, build_query
from frostline.plans.models_sql import (
    SHAPLEY_IMPACTS_CTE,
    TOP_DRIVERS_CTE,
    build_model_outputs_cte,
)
from frostline.plans.scoring_sql import SCORED_BATCHES

SHAPLEY_VALUES = build_query(
    UPLOADED_LOADS,
    build_model_outputs_cte("uploaded", "risk_forest"),
    SHAPLEY_IMPACTS_CTE,
    """SELECT batch_id, line_no, feature, if(abs(high) < 1e-12, 0, high) AS impact_high,
        if(abs(low) < 1e-12, 0, low) AS impact_low, if(abs(medium) < 1e-12, 0, medium) AS impact_medium
    FROM impacts JOIN loads USING (load_no)""",
)

TOP_DRIVERS = build_query(
    SCORED_BATCHES,
    TOP_DRIVERS_CTE,
    "SELECT batch_id, line_no, position, spoilage_risk, feature, impact FROM reasons JOIN scored USING (load_no)",
)

SHAPLEY_IMPORTANCE = build_query(
    USABLE_SHIPMENTS,
    build_model_outputs_cte("usable", "risk_forest", "risk_boosted"),
    SHAPLEY_IMPACTS_CTE,
    """importance AS (
        SELECT model, feature, (avg(abs(high)) + avg(abs(low)) + avg(abs(medium))) / 3 AS mean_abs_shap
        FROM impacts GROUP BY ALL)""",
    """SELECT *,
        row_number() OVER (PARTITION BY model ORDER BY round(mean_abs_shap, 9) DESC, feature)::INT AS position,
        position <= 8 AS is_top
    FROM importance""",
)
