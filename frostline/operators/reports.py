"""Risk and loss reports over shipments deduplicated by ID.

All reports use map-side partial aggregation, so a hot route or product shuffles one row per task. String keys are
grouped by exact match, null keys form their own groups, and null or invalid labels count toward the totals only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    min_by,
    percentile_approx,
    struct,
    trunc,
    try_divide,
    when,
)

from frostline.functions import exposure
from frostline.functions.dates import format_month
from frostline.functions.numeric import all_of, exact_mean, percentage
from frostline.functions.risk import is_high_risk
from frostline.operators.versions import top_n_per_key

TOTAL = "total_shipments"
HIGH_COUNT = "high_risk_count"
HIGH_PCT = "high_risk_pct"
MEAN_SHELF_LIFE_COLUMN = "avg_remaining_shelf_life_hr"
STACKED_KEYS = ("key1", "key2")
PREVIEW_ROWS = 8

# Maximum rank error of the approximate quantiles, as a fraction of a group's rows.
QUANTILE_RANK_ERROR = 0.001


@dataclass(frozen=True)
class Report:
    """A dashboard report definition: grouping keys, metrics and an optional metric to sort by in descending order."""

    name: str
    keys: tuple[str, ...]
    figures: tuple[str, ...]
    descends_by: str | None = None

    def order(self) -> list[Column]:
        """Return the report's sort order, with ties broken by the grouping keys."""
        metric_order = [desc(self.descends_by)] if self.descends_by else []
        return [*metric_order, *map(asc_nulls_last, self.keys)]

    def present(self, aggregated: DataFrame) -> DataFrame:
        """Select the report's columns and apply its sort order."""
        return aggregated.select(*self.keys, *self.figures).orderBy(*self.order())

    def of(self, shipments: DataFrame) -> DataFrame:
        """Compute the report over ``shipments``."""
        return self.present(aggregate_risk_metrics(_with_month(shipments), *self.keys))

    def from_stack(self, stacked: DataFrame) -> DataFrame:
        """Extract this report from the output of ``stacked_reports``."""
        report_rows = stacked.filter(col("report") == self.name)
        return self.present(
            report_rows.withColumnsRenamed(dict(zip(STACKED_KEYS, self.keys)))
        )


ROUTE_RISK_REPORT = Report(
    "route_wise_risk",
    ("origin", "destination"),
    (TOTAL, HIGH_COUNT, HIGH_PCT),
    HIGH_PCT,
)
PRODUCT_LOSS_REPORT = Report(
    "product_wise_loss_risk",
    ("product_category",),
    (TOTAL, MEAN_SHELF_LIFE_COLUMN, HIGH_COUNT),
    HIGH_COUNT,
)
MONTHLY_TREND_REPORT = Report("monthly_risk_trend", ("month",), (TOTAL, HIGH_COUNT))
EQUIPMENT_REPORT = Report(
    "vehicle_packaging_effectiveness",
    ("vehicle_type", "packaging_quality"),
    (TOTAL, HIGH_PCT),
    HIGH_PCT,
)
REPORTS = (
    ROUTE_RISK_REPORT,
    PRODUCT_LOSS_REPORT,
    MONTHLY_TREND_REPORT,
    EQUIPMENT_REPORT,
)


def _with_month(shipments: DataFrame) -> DataFrame:
    return shipments.withColumn("month", format_month("date"))


def risk_counts() -> list[Column]:
    """Return aggregate expressions for the total and high-risk row counts."""
    return [count("*").alias(TOTAL), count_if(is_high_risk()).alias(HIGH_COUNT)]


def with_high_risk_pct(counts: DataFrame) -> DataFrame:
    """Add the high-risk count as a percentage of the total."""
    return counts.withColumn(HIGH_PCT, percentage(col(HIGH_COUNT), col(TOTAL)))


def aggregate_risk_metrics(shipments: DataFrame, *keys: str) -> DataFrame:
    """Compute all four report metrics per group. Spark prunes any that the caller does not select."""
    mean_shelf_life = exact_mean(col("remaining_shelf_life_hr")).alias(
        MEAN_SHELF_LIFE_COLUMN
    )
    metrics = with_high_risk_pct(
        shipments.groupBy(*keys).agg(*risk_counts(), mean_shelf_life)
    )
    return metrics.select(*keys, TOTAL, HIGH_COUNT, HIGH_PCT, MEAN_SHELF_LIFE_COLUMN)


def stacked_reports(shipments: DataFrame) -> DataFrame:
    """Compute all four reports with one scan and one shuffle, keyed by ``report``, ``key1`` and ``key2``."""

    def build_grouping_key(report: Report) -> Column:
        keys = [*map(col, report.keys), lit(None).cast("string")]
        return struct(
            lit(report.name).alias("report"), *map(Column.alias, keys, STACKED_KEYS)
        )

    grouping_keys = inline(array(*map(build_grouping_key, REPORTS)))
    exploded = _with_month(shipments).select(
        "spoilage_risk", "remaining_shelf_life_hr", grouping_keys
    )
    return aggregate_risk_metrics(exploded, "report", *STACKED_KEYS)


def report_previews(stacked: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the top ``num_rows`` rows of each stacked report by its sort order, with their ``position``."""
    sort_metric = coalesce(
        *(
            when(col("report") == r.name, col(r.descends_by))
            for r in REPORTS
            if r.descends_by
        )
    )
    top_rows = top_n_per_key(
        stacked,
        ["report"],
        [sort_metric.desc(), *map(asc_nulls_last, STACKED_KEYS)],
        num_rows,
    )
    return top_rows.select(
        "report", "position", *STACKED_KEYS, TOTAL, HIGH_COUNT, HIGH_PCT
    )


def route_risk_with_unassessed(shipments: DataFrame) -> DataFrame:
    """Compute the route report's metrics plus the number of shipments with a null risk label."""
    unassessed_count = count_if(isnull("spoilage_risk")).alias("unassessed_count")
    return with_high_risk_pct(
        shipments.groupBy(*ROUTE_RISK_REPORT.keys).agg(*risk_counts(), unassessed_count)
    )


def risk_distribution(shipments: DataFrame) -> DataFrame:
    """Count shipments per non-null label, most frequent first."""
    labelled = shipments.filter(isnotnull("spoilage_risk"))
    label_counts = labelled.groupBy("spoilage_risk").agg(count("*").alias("shipments"))
    return label_counts.orderBy(desc("shipments"), "spoilage_risk")


def route_month_heatmap(shipments: DataFrame) -> DataFrame:
    """Compute the high-risk percentage per route and month, along with the route's overall percentage."""
    monthly_metrics = aggregate_risk_metrics(
        _with_month(shipments), *ROUTE_RISK_REPORT.keys, "month"
    ).drop(MEAN_SHELF_LIFE_COLUMN)
    route_window = Window.partitionBy(*ROUTE_RISK_REPORT.keys)
    overall_pct = percentage(
        F.sum(HIGH_COUNT).over(route_window), F.sum(TOTAL).over(route_window)
    )
    return monthly_metrics.withColumn("route_high_risk_pct", overall_pct)


def compute_product_monthly_trend(shipments: DataFrame) -> DataFrame:
    """Compute metrics per product and month for dated shipments, with the month-over-month change in high-risk count."""
    dated_shipments = shipments.filter(isnotnull("date")).withColumn(
        "start", trunc("date", "month")
    )
    product_window = Window.partitionBy("product_category").orderBy("start")
    is_consecutive_month = lag("start").over(product_window) == add_months("start", -1)
    high_risk_change = when(
        is_consecutive_month, col(HIGH_COUNT) - lag(HIGH_COUNT).over(product_window)
    )
    return aggregate_risk_metrics(dated_shipments, "product_category", "start").select(
        "product_category",
        format_month("start").alias("month"),
        TOTAL,
        HIGH_COUNT,
        MEAN_SHELF_LIFE_COLUMN,
        high_risk_change.alias("high_risk_change"),
    )


def equipment_risk_reduction(
    shipments: DataFrame, vehicles: DataFrame, packaging: DataFrame
) -> DataFrame:
    """Compute each known equipment pair's high-risk rate per product and its reduction relative to the lowest-quality pair."""

    def is_lowest_quality(
        master_table: DataFrame, key_column: str, quality_column: str
    ) -> Column:
        return (
            col(key_column)
            == master_table.agg(
                min_by(key_column, struct(quality_column, key_column))
            ).scalar()
        )

    keys = ("product_category", "vehicle_type", "packaging_quality")
    rate = col("high_risk_rate")
    baseline_rate = col("baseline_rate")
    is_baseline = is_lowest_quality(
        vehicles, "vehicle_type", "control_quality"
    ) & is_lowest_quality(packaging, "packaging_quality", "pack_quality")
    return (
        shipments.groupBy(*keys)
        .agg(*risk_counts())
        .join(vehicles, "vehicle_type", "left_semi")
        .join(packaging, "packaging_quality", "left_semi")
        .select(*keys, TOTAL, (col(HIGH_COUNT) / col(TOTAL)).alias("high_risk_rate"))
        .withColumn("baseline_rate", when(is_baseline, rate))
        .withColumn(
            "baseline_rate",
            F.max(baseline_rate).over(Window.partitionBy("product_category")),
        )
        .withColumn("risk_reduction", try_divide(baseline_rate - rate, baseline_rate))
    )


def excursion_profile(shipments: DataFrame) -> DataFrame:
    """Summarize the frequency and severity (in degrees) of temperature excursions per product and vehicle type."""
    temp, safe_min, safe_max = map(
        col, ("effective_transit_temp_c", "safe_temp_min_c", "safe_temp_max_c")
    )
    severity = exposure.excursion_severity(temp, safe_min, safe_max)
    return shipments.groupBy("product_category", "vehicle_type").agg(
        count_if((severity > 0) & (temp > safe_max)).alias("too_warm"),
        count_if((severity > 0) & (temp <= safe_max)).alias("too_cold"),
        count_if(severity == 0).alias("in_band"),
        count_if(severity.isNull()).alias("unmeasured"),
        avg(severity).alias("mean_severity_c"),
        F.max(severity).alias("max_severity_c"),
    )


def compute_loss_by_cause(shipments: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the mean shelf-life hours lost to time, temperature and humidity for each product in ``products``.

    Each loss is linear in one measurement, so the master table is joined after aggregation rather than per shipment.
    """
    has_measurements = all_of(
        map(isnotnull, ("transit_duration_hr", "temp_excursion_hours", "humidity_pct"))
    )
    means = (
        shipments.filter(has_measurements)
        .groupBy("product_category")
        .agg(
            count("*").alias("shipments"),
            avg("transit_duration_hr").alias("time_loss_hr"),
            avg("temp_excursion_hours").alias("excursion"),
            avg(exposure.humidity_stress(col("humidity_pct"))).alias("stress"),
        )
    )
    sensitivity = col("sensitivity")
    return means.join(products, "product_category").select(
        "product_category",
        "shipments",
        "time_loss_hr",
        (col("excursion") * sensitivity * exposure.EXCURSION_WEIGHT).alias(
            "temperature_loss_hr"
        ),
        (col("stress") / 100 * sensitivity * col("base_shelf_life_hr")).alias(
            "humidity_loss_hr"
        ),
    )


def estimate_shelf_life_quantiles(
    shipments: DataFrame, rank_error: float = QUANTILE_RANK_ERROR
) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of remaining shelf life per product, in hours."""
    probabilities = {"p05_hr": 0.05, "p50_hr": 0.5, "p95_hr": 0.95}
    quantiles = percentile_approx(
        "remaining_shelf_life_hr", list(probabilities.values()), round(1 / rank_error)
    )
    return (
        shipments.filter(isnotnull("remaining_shelf_life_hr"))
        .groupBy("product_category")
        .agg(
            count("*").alias("shipments"),
            *(quantiles[i].alias(name) for i, name in enumerate(probabilities)),
        )
    )
