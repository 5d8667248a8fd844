"""DuckDB SQL batch queries that compute the expected final output of the upload streams."""

from frostline.plans.inputs_sql import HIGH_PCT, RISK_COUNTS, build_query
from frostline.plans.scoring_sql import SCORED_BATCHES

STREAM_HIGH_RISK_ALERTS = build_query(
    SCORED_BATCHES,
    """SELECT batch_id, line_no, uploaded_at, consignment_ref, p_high, predicted_remaining_shelf_life_hr
    FROM scored WHERE spoilage_risk = 'High'""",
)

STREAM_DAILY_KPIS = build_query(
    SCORED_BATCHES,
    f"""SELECT make_timestamp(epoch_us(uploaded_at))::DATE AS day, product_category, {RISK_COUNTS}, {HIGH_PCT}
    FROM scored GROUP BY 1, 2""",
)
