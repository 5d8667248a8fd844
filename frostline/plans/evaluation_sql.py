"""DuckDB reference queries for the model evaluation jobs."""

from frostline.plans.inputs_sql import MONTH, USABLE_SHIPMENTS, build_query
from frostline.plans.models_sql import build_model_outputs_cte

_CLASSIFIERS = ("risk_forest", "risk_boosted")
_REGRESSORS = ("life_forest", "life_boosted")


def _build_results_ctes(*model_names: str) -> str:
    return f"""{USABLE_SHIPMENTS}, {build_model_outputs_cte("usable", *model_names)},
results AS MATERIALIZED (SELECT * FROM outputs JOIN loads USING (load_no)),
classes AS (SELECT *, unnest(['High', 'Low', 'Medium']) AS entry FROM unnest({list(_CLASSIFIERS)}) t(model))"""


_CLASS_METRICS_CTE = """
class_figures AS (
    SELECT model, entry, count(*) FILTER (spoilage_risk = entry) AS support,
        count(*) FILTER (class = entry) AS predicted,
        count(*) FILTER (class = entry AND spoilage_risk = entry) AS correct,
        correct / greatest(predicted, 1) AS precision, correct / greatest(support, 1) AS recall,
        2 * correct / greatest(predicted + support, 1) AS f1
    FROM classes LEFT JOIN results USING (model) GROUP BY model, entry)"""

_REGRESSION_ERRORS_CTE = f"""
errors AS (
    SELECT model, count(hours) AS shipments, sqrt(avg((hours - remaining_shelf_life_hr) ** 2)) AS rmse,
        avg(abs(hours - remaining_shelf_life_hr)) AS mae,
        if(count(DISTINCT remaining_shelf_life_hr) > 1, 1 - rmse ** 2 / var_pop(remaining_shelf_life_hr), NULL)
            AS r2
    FROM unnest({list(_REGRESSORS)}) t(model) LEFT JOIN results USING (model) GROUP BY model)"""

CONFUSION_MATRIX = build_query(
    _build_results_ctes(*_CLASSIFIERS),
    """SELECT c.model, entry AS actual_risk, count(*) FILTER (class = 'High') AS predicted_high,
        count(*) FILTER (class = 'Low') AS predicted_low, count(*) FILTER (class = 'Medium') AS predicted_medium
    FROM classes c LEFT JOIN results r ON r.model = c.model AND spoilage_risk = entry GROUP BY ALL""",
)

CLASSIFICATION_REPORT = build_query(
    _build_results_ctes(*_CLASSIFIERS),
    _CLASS_METRICS_CTE,
    "totals AS (SELECT *, sum(support) OVER (PARTITION BY model)::BIGINT AS total FROM class_figures)",
    """SELECT model, entry, precision, recall, f1, support FROM totals
    UNION ALL SELECT model, 'macro', avg(precision), avg(recall), avg(f1), total FROM totals GROUP BY ALL
    UNION ALL SELECT model, 'accuracy', NULL, NULL, sum(correct / greatest(total, 1)), total
        FROM totals GROUP BY ALL
    UNION ALL SELECT model, 'weighted', sum(precision * support / greatest(total, 1)),
        sum(recall * support / greatest(total, 1)), sum(f1 * support / greatest(total, 1)), total
        FROM totals GROUP BY ALL""",
)

ROC_AUC_OVR = build_query(
    _build_results_ctes(*_CLASSIFIERS),
    """points AS (
        SELECT model, entry, spoilage_risk = entry AS is_positive,
            CASE entry WHEN 'High' THEN [high, low, medium] WHEN 'Low' THEN [low, high, medium]
                ELSE [medium, high, low] END AS o,
            if(model = 'risk_forest', o[1], 1 / (1 + (exp(o[2] - o[1]) + exp(o[3] - o[1])))) AS probability
        FROM classes JOIN results USING (model))""",
    """ranks AS (
        SELECT *, rank() OVER (PARTITION BY model, entry ORDER BY probability)
            + (count(*) OVER (PARTITION BY model, entry, probability) - 1) / 2 AS mean_rank
        FROM points)""",
    """areas AS (
        SELECT model, entry, count(*) FILTER (is_positive) AS positives,
            count(*) FILTER (NOT is_positive) AS negatives,
            (sum(mean_rank) FILTER (is_positive) - positives * (positives + 1) / 2)
                / nullif(positives * negatives, 0) AS auc
        FROM classes LEFT JOIN ranks USING (model, entry) GROUP BY model, entry)""",
    """SELECT * FROM areas
    UNION ALL SELECT model, 'macro', NULL, NULL, if(count(auc) = 3, avg(auc), NULL) FROM areas GROUP BY model""",
)

ALERT_THRESHOLD_TRADEOFF = build_query(
    _build_results_ctes("risk_forest"),
    "trials AS (SELECT high, spoilage_risk = 'High' AS spoiled, unnest(range(1, 20)) / 20 AS threshold FROM results)",
    """SELECT threshold, count(*) FILTER (spoiled AND high >= threshold) AS caught,
        count(*) FILTER (spoiled AND high < threshold) AS missed,
        count(*) FILTER (NOT spoiled AND high >= threshold) AS false_alerts,
        caught / greatest(caught + false_alerts, 1) AS precision, caught / greatest(caught + missed, 1) AS recall
    FROM trials GROUP BY threshold ORDER BY threshold""",
)

REGRESSION_METRICS = build_query(
    _build_results_ctes(*_REGRESSORS), _REGRESSION_ERRORS_CTE, "SELECT * FROM errors"
)

SELECT_BEST_MODELS = build_query(
    _build_results_ctes(*_CLASSIFIERS, *_REGRESSORS),
    _CLASS_METRICS_CTE,
    _REGRESSION_ERRORS_CTE,
    """scores AS (
        SELECT model, 'classification' AS task, avg(f1 ORDER BY entry) AS score, -score AS loss
        FROM class_figures GROUP BY model
        UNION ALL SELECT model, 'regression', rmse, rmse FROM errors)""",
    """SELECT model, task, score,
        row_number() OVER (PARTITION BY task ORDER BY loss, model LIKE '%boosted') = 1 AS is_best
    FROM scores""",
)

MODEL_QUALITY_BY_SEGMENT = build_query(
    _build_results_ctes("risk_forest", "life_boosted"),
    f"""SELECT product_category, {MONTH} AS month, count(*) AS shipments,
        avg((class = spoilage_risk)::INT) AS accuracy,
        count(*) FILTER (spoilage_risk = 'High' AND class <> 'High') AS missed_high,
        count(*) FILTER (spoilage_risk <> 'High' AND class = 'High') AS false_high,
        avg((class = 'Medium')::INT) FILTER (spoilage_risk = 'Medium') AS medium_recall,
        avg(abs(predicted_hours - remaining_shelf_life_hr)) AS mae_hr
    FROM (FROM results WHERE model = 'risk_forest')
    JOIN (SELECT load_no, hours AS predicted_hours FROM results WHERE model = 'life_boosted') USING (load_no)
    GROUP BY 1, 2""",
)

FORMULA_BASELINE_ERRORS = build_query(
    _build_results_ctes("life_boosted"),
    """estimates AS (
        SELECT *, avg(remaining_shelf_life_hr) OVER (PARTITION BY product_category) AS mean_hours,
            transit_duration_hr / base_shelf_life_hr + temp_excursion_hours / base_shelf_life_hr * sensitivity * 3
                + greatest(0, humidity_pct - 65) / 10 / 100 * sensitivity AS consumed,
            greatest(0, base_shelf_life_hr * (1 - least(1.5e0, greatest(0, consumed)))) AS formula_hours
        FROM results JOIN (SELECT product_category, sensitivity FROM products) USING (product_category))""",
    """SELECT product_category, count(*) AS shipments,
        avg(abs(formula_hours - remaining_shelf_life_hr)) AS formula_mae_hr,
        avg(abs(hours - remaining_shelf_life_hr)) AS model_mae_hr,
        avg(abs(mean_hours - remaining_shelf_life_hr)) AS mean_mae_hr
    FROM estimates GROUP BY 1""",
)
