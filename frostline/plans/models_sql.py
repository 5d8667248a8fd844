"""DuckDB SQL for the saved models: predictions by tree traversal and Shapley values by coalition enumeration."""

from frostline.plans.inputs_sql import IS_COMPLETE, round_half_up_sql

NUMERIC_FEATURES = {
    "distance_km": "distance_km",
    "transit_duration_hr": "transit_duration_hr",
    "ambient_temp_c": "ambient_temp_c",
    "humidity_pct": "humidity_pct",
    "effective_transit_temp_c": "effective_transit_temp_c",
    "temp_excursion_hours": "temp_excursion_hours",
    "base_shelf_life_hr": "base_shelf_life_hr",
    "transit_vs_shelf_life_ratio": "transit_duration_hr / nullif(base_shelf_life_hr, 0)",
    "humidity_deviation": "if(humidity_pct < 65, 0, humidity_pct - 65)",
    "temp_out_of_band": (
        "if(effective_transit_temp_c < safe_temp_min_c OR effective_transit_temp_c > safe_temp_max_c, 1, 0)"
    ),
}

_FEATURE_VALUE = f"""CASE feature
    {" ".join(f"WHEN '{name}' THEN {value}" for name, value in NUMERIC_FEATURES.items())}
    WHEN 'product_category_' || product_category THEN 1
    WHEN 'vehicle_type_' || vehicle_type THEN 1
    WHEN 'packaging_quality_' || packaging_quality THEN 1
    ELSE 0 END"""


def build_model_outputs_cte(source: str, *model_names: str) -> str:
    """Build the ``loads`` CTE (numbered ``source`` rows) and the ``outputs`` CTE (predictions for complete rows).

    Classifiers output ``high``, ``low`` and ``medium`` plus the predicted ``class``; regressors
    output only ``hours``.
    """
    return f"""
loads AS MATERIALIZED (SELECT row_number() OVER () AS load_no, * FROM {source}),
nodes AS MATERIALIZED (
    SELECT model, tree_id, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, max_depth := 2)
    FROM model_trees WHERE model IN {list(model_names)}),
trees AS (
    SELECT model, tree_id, if(model LIKE '%forest', count(*) OVER (PARTITION BY model), 1) AS divisor
    FROM nodes WHERE node = 0),
feature_values AS MATERIALIZED (
    SELECT load_no, feature, ({_FEATURE_VALUE})::DOUBLE AS value
    FROM (SELECT *, unnest((SELECT list(DISTINCT feature) FROM nodes WHERE feature IS NOT NULL)) AS feature
          FROM loads WHERE {IS_COMPLETE})),
walk(load_no, tree_id, node) AS (
    SELECT load_no, unnest((SELECT list(tree_id) FROM trees)), 0 FROM loads WHERE {IS_COMPLETE}
    UNION ALL
    SELECT load_no, tree_id, if(value <= threshold, left_node, right_node)
    FROM walk JOIN nodes USING (tree_id, node) JOIN feature_values USING (load_no, feature)),
outputs AS (
    SELECT load_no, model,
        sum(outputs[1]) / divisor AS high, sum(outputs[2]) / divisor AS low,
        sum(outputs[3]) / divisor AS medium, sum(outputs[1]) / divisor AS hours,
        CASE WHEN high >= low AND high >= medium THEN 'High' WHEN low >= medium THEN 'Low' ELSE 'Medium' END
            AS class
    FROM walk JOIN nodes USING (tree_id, node) JOIN trees USING (model, tree_id)
    WHERE feature IS NULL GROUP BY load_no, model, divisor)"""


def build_scored_cte(source: str) -> str:
    """Build the ``scored`` CTE: ``source`` rows with the serving models' predictions (null for incomplete rows)."""
    return f"""{build_model_outputs_cte(source, "risk_forest", "life_boosted")},
scored AS (
    SELECT loads.*, risk.class AS spoilage_risk, risk.high AS p_high, risk.low AS p_low,
        risk.medium AS p_medium, {round_half_up_sql("life.hours", 1)} AS predicted_remaining_shelf_life_hr
    FROM loads
    LEFT JOIN (FROM outputs WHERE model = 'risk_forest') risk USING (load_no)
    LEFT JOIN (FROM outputs WHERE model = 'life_boosted') life USING (load_no))"""


# Defines ``impacts``: Shapley values per classifier, complete load and feature. Must follow the CTEs from
# ``build_model_outputs_cte``. Each leaf is a cooperative game whose players are the features on its path. Feature
# sets are bitmasks: ``agreeing`` holds the features whose splits the load satisfies, and ``known`` is a coalition.
SHAPLEY_IMPACTS_CTE = """
paths(tree_id, node, steps) AS (
    SELECT tree_id, 0, []::STRUCT(parent INT, child INT)[] FROM trees WHERE model LIKE 'risk%'
    UNION ALL
    SELECT tree_id, child, list_append(steps, {parent: node, child: child})
    FROM (SELECT *, unnest([left_node, right_node]) AS child
          FROM paths JOIN nodes USING (tree_id, node) WHERE feature IS NOT NULL)),
players AS MATERIALIZED (
    SELECT step.tree_id, leaf, split.feature, product(branch.cover / split.cover) AS cover_share,
        max(if(child = split.right_node, split.threshold, '-inf'::DOUBLE)) AS above,
        min(if(child = split.left_node, split.threshold, 'inf'::DOUBLE)) AS up_to,
        1 << (row_number() OVER (PARTITION BY step.tree_id, leaf) - 1) AS flag,
        count(*) OVER (PARTITION BY step.tree_id, leaf)::INT AS size
    FROM (SELECT tree_id, node AS leaf, unnest(steps, max_depth := 2)
          FROM paths JOIN nodes USING (tree_id, node) WHERE feature IS NULL) step
    JOIN nodes split ON split.tree_id = step.tree_id AND split.node = parent
    JOIN nodes branch ON branch.tree_id = step.tree_id AND branch.node = child
    GROUP BY step.tree_id, leaf, split.feature),
agreement AS MATERIALIZED (
    SELECT load_no, tree_id, leaf, bit_or(if(value > above AND value <= up_to, flag, 0)) AS agreeing
    FROM players JOIN feature_values USING (feature) GROUP BY ALL),
coalitions AS (
    SELECT tree_id, leaf, agreeing, known, bit_count(known)::INT AS members,
        product(if(known & flag = 0, cover_share, (agreeing & flag <> 0)::INT)) AS reach
    FROM (SELECT *, unnest(range(1 << size)) AS known
          FROM (SELECT DISTINCT tree_id, leaf, agreeing FROM agreement) JOIN players USING (tree_id, leaf))
    GROUP BY ALL),
leaf_shares AS (
    SELECT tree_id, leaf, agreeing, feature,
        sum(reach / factorial(size) * if(known & flag = 0,
            -factorial(members) * factorial(size - members - 1),
            factorial(members - 1) * factorial(size - members))) AS share
    FROM coalitions JOIN players USING (tree_id, leaf) GROUP BY ALL),
impacts AS (
    SELECT load_no, model, feature, sum(high) AS high, sum(low) AS low, sum(medium) AS medium
    FROM agreement JOIN (
        SELECT s.*, model, share * outputs[1] / divisor AS high, share * outputs[2] / divisor AS low,
            share * outputs[3] / divisor AS medium
        FROM leaf_shares s JOIN (nodes JOIN trees USING (model, tree_id)) n
            ON n.tree_id = s.tree_id AND n.node = s.leaf) USING (tree_id, leaf, agreeing)
    GROUP BY ALL)"""

# Defines ``reasons``: the top six features by absolute impact on each load's predicted class. Must follow ``scored``.
TOP_DRIVERS_CTE = f"""{SHAPLEY_IMPACTS_CTE},
reasons AS (
    SELECT *, row_number() OVER (PARTITION BY load_no ORDER BY round(abs(impact), 9) DESC, feature)::INT
        AS position
    FROM (SELECT load_no, feature,
              CASE spoilage_risk WHEN 'High' THEN high WHEN 'Low' THEN low ELSE medium END AS impact
          FROM impacts JOIN scored USING (load_no))
    QUALIFY position <= 6)"""
