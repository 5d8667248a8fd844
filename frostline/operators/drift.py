"""Measure feature drift between uploaded loads and the training history with the population stability index (PSI)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    month,
    posexplode,
    struct,
    try_divide,
    when,
)

from frostline.functions.dates import format_month, utc_month
from frostline.functions.features import (
    MEASURED_FEATURES,
    ROW_FEATURES,
    derived_features,
)
from frostline.functions.numeric import sum_columns
from frostline.operators.ranking import with_running_total
from frostline.runtime import materialize
from frostline.schemas import CATEGORY_COLUMNS

BINS = 10

# Lower bound on a bin's share, which keeps the PSI finite when a bin is empty on one side.
MIN_BIN_SHARE = 0.0001


def _numeric_feature_columns() -> list[Column]:
    """Return the column expressions for ``ROW_FEATURES``, in order."""
    return [
        *map(col, MEASURED_FEATURES),
        *(value.cast("double") for value in derived_features().values()),
    ]


def compute_numeric_profiles(history: DataFrame) -> list[Row]:
    """Return each numeric feature's ``lowest`` and ``highest`` value and exact deciles (``cuts``), in feature order."""
    row_count = history.count()
    feature_values = history.select(
        posexplode(array(*_numeric_feature_columns())).alias("feature", "value")
    )
    value_counts = feature_values.groupBy("feature", "value").count()
    ranked = with_running_total(
        value_counts, "rank", col("count"), ["value"], ["feature"]
    )
    deciles = (
        F.min(when(col("rank") * BINS >= i * row_count, col("value")))
        for i in range(1, BINS)
    )
    bounds = (F.min("value").alias("lowest"), F.max("value").alias("highest"))
    return sorted(
        ranked.groupBy("feature").agg(*bounds, array(*deciles).alias("cuts")).collect()
    )


def _bin_counts(loads: DataFrame, period: Column, profiles: list[Row]) -> DataFrame:
    """Count the ``rows`` per period, ``feature`` and ``bin``, and how many fall ``outside`` the historical range."""

    def build_bin_entry(
        feature: str, bin_name: Column, is_out_of_range: Column
    ) -> Column:
        return struct(
            lit(feature).alias("feature"),
            bin_name.alias("bin"),
            is_out_of_range.alias("outside"),
        )

    entries = [
        build_bin_entry(name, col(name), lit(False)) for name in CATEGORY_COLUMNS
    ]
    for name, value, profile in zip(ROW_FEATURES, _numeric_feature_columns(), profiles):
        bin_index = sum_columns(
            (value > boundary).cast("int") for boundary in profile.cuts
        )
        entries.append(
            build_bin_entry(
                name,
                bin_index.cast("string"),
                ~value.between(profile.lowest, profile.highest),
            )
        )
    binned = loads.select(period.alias("period"), inline(array(*entries))).groupBy(
        "period", "feature", "bin"
    )
    return materialize(
        binned.agg(count("*").alias("rows"), count_if("outside").alias("outside"))
    )


def _count_rows_per_period(bin_counts: DataFrame, output_column: str) -> DataFrame:
    """Count rows per period using one numeric feature, which only has bins if the history is non-empty."""
    return (
        bin_counts.filter(col("feature") == ROW_FEATURES[0])
        .groupBy("period")
        .agg(F.sum("rows").alias(output_column))
    )


def compute_monthly_drift(history: DataFrame, uploads: DataFrame) -> DataFrame:
    """Compare each month's complete uploads with the stored usable history for the same calendar month.

    Returns one row per month and feature with both row counts, the ``psi``, and ``unseen_rows``: the number of rows
    with a numeric value outside the range of the full history or a category absent from it. The result is empty
    if there is no history.
    """
    profiles = compute_numeric_profiles(history)
    baseline_counts = _bin_counts(history, month("date"), profiles)
    upload_counts = _bin_counts(uploads, utc_month("uploaded_at"), profiles)
    # Broadcast the monthly totals, since the number of months is bounded.
    baseline_totals = _count_rows_per_period(
        baseline_counts, "season_rows"
    ).withColumnRenamed("period", "season")
    monthly_totals = (
        _count_rows_per_period(upload_counts, "uploaded_rows")
        .withColumn("season", month("period"))
        .join(baseline_totals, "season", "left")
    )
    monthly_totals = broadcast(monthly_totals.fillna(0, "season_rows"))

    known_bins = baseline_counts.select(
        "feature", "bin", lit(True).alias("is_known")
    ).distinct()
    is_unseen_category = (
        col("feature").isin(*CATEGORY_COLUMNS) & isnotnull("bin") & isnull("is_known")
    )
    unseen_count = (
        when(is_unseen_category, col("rows")).otherwise(col("outside")).alias("unseen")
    )
    upload_bins = upload_counts.join(known_bins, ["feature", "bin"], "left").select(
        "period", "feature", "bin", "rows", unseen_count
    )
    baseline_bins = baseline_counts.toDF(
        "season", "feature", "bin", "past_rows", "outside"
    ).join(monthly_totals, "season")
    combined = upload_bins.unionByName(
        baseline_bins.select("period", "feature", "bin", "past_rows"),
        allowMissingColumns=True,
    )
    bin_totals = combined.groupBy("period", "feature", "bin").agg(
        *(F.sum(c).alias(c) for c in ("rows", "past_rows", "unseen"))
    )

    upload_share, baseline_share = (
        greatest(try_divide(numerator, denominator), lit(MIN_BIN_SHARE))
        for numerator, denominator in (
            ("rows", "uploaded_rows"),
            ("past_rows", "season_rows"),
        )
    )
    psi_term = when(
        col("season_rows") > 0,
        (upload_share - baseline_share) * log(upload_share / baseline_share),
    )
    return (
        bin_totals.join(monthly_totals, "period")
        .groupBy(
            format_month("period").alias("month"),
            "feature",
            "uploaded_rows",
            "season_rows",
        )
        .agg(F.sum(psi_term).alias("psi"), F.sum("unseen").alias("unseen_rows"))
    )
