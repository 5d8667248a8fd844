"""DuckDB reference queries for the feature engineering and encoding jobs."""

from frostline.plans.inputs_sql import (
    CURRENT_SHIPMENTS,
    IS_COMPLETE,
    UPLOADED_LOADS,
    USABLE_SHIPMENTS,
    build_query,
)
from frostline.plans.models_sql import NUMERIC_FEATURES

_ROUTE_KEY = "origin || '_' || destination"
_RISK_SCORE = "CASE spoilage_risk WHEN 'Low' THEN 0e0 WHEN 'Medium' THEN 0.5e0 WHEN 'High' THEN 1e0 END"
_CATEGORIES = "[product_category, vehicle_type, packaging_quality]"

_LEVELS_CTE = f"""
levels AS (
    SELECT place, level, count(*) AS shipments
    FROM (SELECT unnest([1, 2, 3]) AS place, unnest({_CATEGORIES}) AS level FROM usable)
    WHERE level IS NOT NULL GROUP BY ALL)"""


def _build_route_scores_cte(source_table: str) -> str:
    return f"""
route_scores AS (
    SELECT {_ROUTE_KEY} AS route, count(*) AS labelled_shipments, avg({_RISK_SCORE}) AS route_risk_score
    FROM {source_table} WHERE route IS NOT NULL AND {_RISK_SCORE} IS NOT NULL GROUP BY 1)"""


def _build_vectors_cte(source_table: str, default_score: str) -> str:
    return f"""{_LEVELS_CTE}, {_build_route_scores_cte("usable")},
vectors AS (
    SELECT *, [if({_CATEGORIES}[known.place] = known.level, 1e0, 0e0) FOR known IN vocabulary] AS indicators,
        [{", ".join(NUMERIC_FEATURES.values())}, coalesce(route_risk_score, ({default_score}))] AS numbers
    FROM (SELECT *, (SELECT coalesce(list(levels ORDER BY place, level), []) FROM levels) AS vocabulary
          FROM {source_table} WHERE {IS_COMPLETE})
    LEFT JOIN route_scores ON route = {_ROUTE_KEY})"""


DERIVE_FEATURES = f"""
SELECT shipment_id, received_at, {_ROUTE_KEY} AS route,
    {NUMERIC_FEATURES["transit_vs_shelf_life_ratio"]} AS transit_vs_shelf_life_ratio,
    {NUMERIC_FEATURES["humidity_deviation"]} AS humidity_deviation,
    {NUMERIC_FEATURES["temp_out_of_band"]} AS temp_out_of_band, {_RISK_SCORE} AS risk_numeric
FROM shipments"""

CLASS_WEIGHTS = build_query(
    USABLE_SHIPMENTS,
    """SELECT spoilage_risk, count(*) AS class_rows,
        sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
    FROM usable GROUP BY 1""",
)

ENCODE_RISK_LABELS = build_query(
    USABLE_SHIPMENTS,
    """classes AS (
        SELECT (row_number() OVER (ORDER BY spoilage_risk) - 1)::INT AS label_code,
            spoilage_risk AS decoded_label
        FROM usable GROUP BY spoilage_risk)""",
    """SELECT shipment_id, spoilage_risk, label_code, decoded_label, label_code IS NULL AS is_unseen
    FROM current_shipments LEFT JOIN classes ON decoded_label = spoilage_risk WHERE spoilage_risk IS NOT NULL""",
)

FIT_ROUTE_RISK = build_query(
    CURRENT_SHIPMENTS,
    _build_route_scores_cte("current_shipments"),
    "SELECT * FROM route_scores",
)

ROUTE_RISK_SCORING = build_query(
    CURRENT_SHIPMENTS,
    _build_route_scores_cte("current_shipments"),
    f"""SELECT batch_id, line_no, {_ROUTE_KEY} AS route, s.route IS NOT NULL AS seen,
        coalesce(route_risk_score, (SELECT avg(route_risk_score) FROM route_scores)) AS route_risk_score
    FROM batch_rows LEFT JOIN route_scores s ON s.route = {_ROUTE_KEY}""",
)

FEATURE_VOCABULARY = build_query(
    USABLE_SHIPMENTS,
    _LEVELS_CTE,
    f"numbers AS (SELECT {[*NUMERIC_FEATURES, 'route_risk_score']} AS names)",
    """features AS (
        SELECT place, ['product_category_', 'vehicle_type_', 'packaging_quality_'][place] || level AS feature,
            shipments
        FROM levels
        UNION ALL SELECT 3 + generate_subscripts(names, 1), unnest(names), NULL FROM numbers)""",
    "SELECT (row_number() OVER (ORDER BY place, feature) - 1)::INT AS position, feature, shipments FROM features",
)

FEATURE_MATRIX = build_query(
    USABLE_SHIPMENTS,
    _build_vectors_cte(
        "usable", default_score=f"SELECT avg({_RISK_SCORE}) FROM usable"
    ),
    "SELECT shipment_id, indicators || numbers AS features, spoilage_risk, remaining_shelf_life_hr FROM vectors",
)

ALIGN_BATCH_FEATURES = build_query(
    USABLE_SHIPMENTS,
    UPLOADED_LOADS,
    _build_vectors_cte(
        "uploaded", default_score="SELECT avg(route_risk_score) FROM route_scores"
    ),
    """SELECT batch_id, line_no, indicators || numbers AS features,
        3 - coalesce(list_sum(indicators), 0)::INT AS unseen_levels
    FROM vectors""",
)
