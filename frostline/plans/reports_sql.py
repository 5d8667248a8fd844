"""DuckDB SQL for the dashboard reports."""

from frostline.plans.inputs_sql import (
    CURRENT_SHIPMENTS,
    EXCURSION_DEGREES,
    HIGH_COUNT,
    HIGH_PCT,
    MONTH,
    RISK_COUNTS,
    percentage_sql,
    build_query,
)

_PICOHOURS = "sum((remaining_shelf_life_hr::TEXT::DECIMAL(24, 12) * 1e12::DECIMAL(14, 0))::HUGEINT)"
_DIVISOR = "(count(remaining_shelf_life_hr) * 1000000000000::HUGEINT)"
_MEAN_HOURS = f"""
    (sign({_PICOHOURS}) * ((20 * abs({_PICOHOURS}) + {_DIVISOR}) // (2 * {_DIVISOR})))::DOUBLE / 10
    AS avg_remaining_shelf_life_hr"""


def build_stacked_reports_cte(source: str) -> str:
    """Build the ``stacked`` CTE: the union of the four reports over ``source``, each with every metric."""
    group_keys_by_report = {
        "route_wise_risk": "origin AS key1, destination AS key2",
        "product_wise_loss_risk": "product_category, NULL",
        "monthly_risk_trend": f"{MONTH}, NULL",
        "vehicle_packaging_effectiveness": "vehicle_type, packaging_quality",
    }
    report_queries = [
        f"SELECT '{name}' AS report, {keys}, {RISK_COUNTS}, {HIGH_PCT}, {_MEAN_HOURS} FROM {source} GROUP BY 2, 3"
        for name, keys in group_keys_by_report.items()
    ]
    return f"stacked AS ({' UNION ALL '.join(report_queries)})"


ROUTE_WISE_RISK = build_query(
    CURRENT_SHIPMENTS,
    f"""SELECT origin, destination, {RISK_COUNTS}, {HIGH_PCT}
    FROM current_shipments GROUP BY ALL ORDER BY high_risk_pct DESC""",
)

PRODUCT_WISE_LOSS_RISK = build_query(
    CURRENT_SHIPMENTS,
    f"""SELECT product_category, count(*) AS total_shipments, {_MEAN_HOURS}, {HIGH_COUNT} AS high_risk_count
    FROM current_shipments GROUP BY ALL ORDER BY high_risk_count DESC""",
)

MONTHLY_RISK_TREND = build_query(
    CURRENT_SHIPMENTS,
    f"SELECT {MONTH} AS month, {RISK_COUNTS} FROM current_shipments GROUP BY 1 ORDER BY 1",
)

VEHICLE_PACKAGING_EFFECTIVENESS = build_query(
    CURRENT_SHIPMENTS,
    f"""SELECT vehicle_type, packaging_quality, count(*) AS total_shipments, {HIGH_PCT}
    FROM current_shipments GROUP BY ALL ORDER BY high_risk_pct DESC""",
)

REPORT_PREVIEWS = build_query(
    CURRENT_SHIPMENTS,
    build_stacked_reports_cte("current_shipments"),
    """SELECT report,
        row_number() OVER (PARTITION BY report ORDER BY
            CASE report WHEN 'monthly_risk_trend' THEN 0 WHEN 'product_wise_loss_risk' THEN high_risk_count
                ELSE high_risk_pct END DESC,
            key1 NULLS LAST, key2 NULLS LAST)::INT AS position,
        key1, key2, total_shipments, high_risk_count, high_risk_pct
    FROM stacked QUALIFY position <= 8""",
)

RISK_DISTRIBUTION = build_query(
    CURRENT_SHIPMENTS,
    """SELECT spoilage_risk, count(*) AS shipments
    FROM current_shipments WHERE spoilage_risk IS NOT NULL GROUP BY 1 ORDER BY 2 DESC""",
)

ROUTE_MONTH_RISK_HEATMAP = build_query(
    CURRENT_SHIPMENTS,
    f"""SELECT *, {percentage_sql("sum(high_risk_count) OVER route", "sum(total_shipments) OVER route")}
        AS route_high_risk_pct
    FROM (SELECT origin, destination, {MONTH} AS month, {RISK_COUNTS}, {HIGH_PCT}
          FROM current_shipments GROUP BY ALL)
    WINDOW route AS (PARTITION BY origin, destination)""",
)

PRODUCT_MONTHLY_LOSS_TREND = build_query(
    CURRENT_SHIPMENTS,
    f"""months AS (
        SELECT product_category, {MONTH} AS month, year(date) * 12 + month(date) AS month_no,
            {RISK_COUNTS}, {_MEAN_HOURS}
        FROM current_shipments WHERE date IS NOT NULL GROUP BY 1, 2, 3)""",
    """SELECT now.* EXCLUDE (month_no), now.high_risk_count - earlier.high_risk_count AS high_risk_change
    FROM months now LEFT JOIN months earlier
        ON now.product_category IS NOT DISTINCT FROM earlier.product_category
        AND now.month_no = earlier.month_no + 1""",
)

EQUIPMENT_RISK_REDUCTION = build_query(
    CURRENT_SHIPMENTS,
    f"""rates AS (
        SELECT product_category, vehicle_type, packaging_quality, count(*) AS total_shipments,
            {HIGH_COUNT} / count(*) AS high_risk_rate
        FROM current_shipments JOIN vehicles USING (vehicle_type) JOIN packaging USING (packaging_quality)
        GROUP BY ALL)""",
    """baselines AS (
        SELECT product_category, high_risk_rate AS baseline_rate FROM rates
        WHERE vehicle_type = (SELECT vehicle_type FROM vehicles ORDER BY control_quality, 1 LIMIT 1)
        AND packaging_quality = (SELECT packaging_quality FROM packaging ORDER BY pack_quality, 1 LIMIT 1))""",
    """SELECT r.*, baseline_rate, (baseline_rate - high_risk_rate) / nullif(baseline_rate, 0) AS risk_reduction
    FROM rates r LEFT JOIN baselines b ON r.product_category IS NOT DISTINCT FROM b.product_category""",
)

EXCURSION_PROFILE = build_query(
    CURRENT_SHIPMENTS,
    f"""judged AS (
        SELECT product_category, vehicle_type,
            CASE WHEN effective_transit_temp_c + safe_temp_min_c + safe_temp_max_c IS NULL THEN 'unmeasured'
                WHEN effective_transit_temp_c > safe_temp_max_c THEN 'warm'
                WHEN effective_transit_temp_c < safe_temp_min_c THEN 'cold' ELSE 'fine' END AS verdict,
            if(verdict = 'unmeasured', NULL, {EXCURSION_DEGREES}) AS severity
        FROM current_shipments)""",
    """SELECT product_category, vehicle_type,
        count(*) FILTER (verdict = 'warm') AS too_warm, count(*) FILTER (verdict = 'cold') AS too_cold,
        count(*) FILTER (verdict = 'fine') AS in_band, count(*) FILTER (verdict = 'unmeasured') AS unmeasured,
        avg(severity) AS mean_severity_c, max(severity) AS max_severity_c
    FROM judged GROUP BY ALL""",
)

SHELF_LIFE_LOSS_BY_CAUSE = build_query(
    CURRENT_SHIPMENTS,
    """SELECT product_category, count(*) AS shipments, avg(transit_duration_hr) AS time_loss_hr,
        avg(temp_excursion_hours * sensitivity * 3) AS temperature_loss_hr,
        avg(greatest(0, humidity_pct - 65) / 10 / 100 * sensitivity * p.base_shelf_life_hr) AS humidity_loss_hr
    FROM current_shipments JOIN products p USING (product_category)
    WHERE transit_duration_hr + temp_excursion_hours + humidity_pct IS NOT NULL GROUP BY 1""",
)
