"""Reporting and gating jobs over loads, submitted price files and scenario files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.functions.columns import parse_day, parse_rate
from lanecast.operators import checks, cities, profiles, submissions
from lanecast.operators.quantiles import grouped_quantiles
from lanecast.operators.splits import named_splits, training_cutoff
from lanecast.session import fresh_path
from lanecast.sources import export
from lanecast.sources.tables import (
    load_template,
    open_loads,
    rated_loads,
    scenario_rates,
    scenario_specs,
    submitted_rates,
    table_path,
)


def _final_period(spark: SparkSession, root: str) -> DataFrame:
    return training_cutoff(rated_loads(spark, root), check=False)


# ----------------------------------------------------------------- lookups


def city_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent coordinates per city over the final training period, delivery side winning."""
    return cities.city_coordinates(_final_period(spark, root))


def coordinate_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Open loads with incomplete endpoints filled, both values, from the learned city coordinates."""
    lookup = cities.city_coordinates(_final_period(spark, root))
    filled = cities.backfill_coordinates(open_loads(spark, root), lookup)
    return filled.select(
        "load_id", "posted_at", "pickup", "delivery", "pickup_lat", "pickup_lon", "delivery_lat", "delivery_lon"
    )


def template_join(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Template ids in ordinal order with the last submitted valid price for each.

    With ``strict`` the job fails naming the count of ids left without a price.
    """
    aligned = submissions.template_join(submitted_rates(spark, root), load_template(spark, root))
    return submissions.require_all_priced(aligned) if strict else aligned


def id_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return submissions.id_reconciliation(submitted_rates(spark, root), load_template(spark, root))


def checked_rate_coercion(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Submitted prices as finite doubles with a validity flag; ``strict`` fails on any invalid one."""
    coerced = submissions.coerce_rates(submitted_rates(spark, root))
    return submissions.require_valid_rates(coerced) if strict else coerced


def predictions_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the template-aligned prices as one CSV file and read it back with line numbers."""
    aligned = submissions.template_join(submitted_rates(spark, root), load_template(spark, root))
    target = out_dir or fresh_path(spark, "predictions-export")
    inputs = [table_path(root, t) for t in ("submitted_rates", "load_template")]
    path = export.write_single_csv(aligned, target, "ordinal", ["load_id", "predicted_rate"], inputs)
    return export.read_back_prices(spark, path)


# ---------------------------------------------------------------- profiles


def split_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, date range and target mean, median and sample deviation per split and fold."""
    tagged = named_splits(rated_loads(spark, root))
    y = F.col("posted_rate")
    stats = tagged.groupBy("split", "fold").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("date_min"),
        F.max("date").alias("date_max"),
        F.avg(y).alias("target_mean"),
        F.stddev_samp(y).alias("target_std"),
    )
    med = grouped_quantiles(tagged, "posted_rate", {"target_median": 0.5}, ["split", "fold"], count_col=None)
    return stats.join(med, ["split", "fold"], "left").select(
        "split", "fold", "rows", "date_min", "date_max", "target_mean", "target_median", "target_std"
    )


def training_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, date range and target mean and median of the final training set."""
    rows = _final_period(spark, root).where(F.col("posted_rate").isNotNull())
    stats = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("date_min"),
        F.max("date").alias("date_max"),
        F.avg("posted_rate").alias("target_mean"),
    )
    med = grouped_quantiles(rows, "posted_rate", {"target_median": 0.5}, count_col=None)
    return stats.crossJoin(med).select("rows", "date_min", "date_max", "target_mean", "target_median")


def distribution_diagnostics(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Distribution of template-aligned submitted prices against the training target.

    The two rows are written as a table in ``out_dir`` or a new folder, never onto
    an input, and read back.
    """
    path = out_dir or fresh_path(spark, "diagnostics")
    export.refuse_inputs(path, [table_path(root, t) for t in ("submitted_rates", "load_template", "rated_loads")])
    aligned = submissions.aligned_prices(submitted_rates(spark, root), load_template(spark, root))
    profiles.distribution_diagnostics(aligned, _final_period(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def prediction_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, median, extremes and unusable prices of a submitted price file."""
    sub = submitted_rates(spark, root).select(parse_rate("predicted_rate").alias("p"))
    stats = sub.agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("p").alias("mean"),
        F.min("p").alias("min"),
        F.max("p").alias("max"),
        F.count_if(~F.coalesce(F.col("p") > 0, F.lit(False))).alias("invalid_count"),
    )
    med = grouped_quantiles(sub, "p", {"median": 0.5}, count_col=None)
    return stats.crossJoin(med).select("count", "mean", "median", "min", "max", "invalid_count")


def holdout_sanity(spark: SparkSession, root: str) -> DataFrame:
    return profiles.holdout_sanity(open_loads(spark, root), _final_period(spark, root))


def unseen_cities(spark: SparkSession, root: str) -> DataFrame:
    return profiles.first_unseen_cities(open_loads(spark, root), _final_period(spark, root))


def data_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiles.data_quality_profile(_final_period(spark, root), open_loads(spark, root))


def target_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiles.target_profile(_final_period(spark, root))


def approx_rate_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch quantiles of the price per equipment over the final training period."""
    rows = _final_period(spark, root).where(F.col("posted_rate").isNotNull())
    return profiles.approx_price_quantiles(rows)


def approx_rate_per_mile_medians(spark: SparkSession, root: str) -> DataFrame:
    """Sketch median price per mile per equipment and overall: the rate-per-mile baseline at scale."""
    d = F.col("distance")
    rows = _final_period(spark, root).where(F.col("posted_rate").isNotNull() & d.isNotNull() & (d != 0))
    return profiles.approx_rate_per_mile_medians(rows)


def scenario_series(spark: SparkSession, root: str) -> DataFrame:
    """Per submitted scenario: days, first date and its rate, and the range of rates."""
    r = scenario_rates(spark, root).select(
        "scenario_id", "line_no", parse_day("date").alias("day"), parse_rate("predicted_rate").alias("rate")
    )
    r = r.where(F.col("day").isNotNull() & F.col("rate").isNotNull())
    return r.groupBy("scenario_id").agg(
        F.count_distinct("day").alias("n_days"),
        F.min("day").alias("first_date"),
        F.min_by("rate", F.struct("day", "line_no")).alias("first_rate"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
    )


# ------------------------------------------------------------------ checks


def submission_checks(spark: SparkSession, root: str) -> DataFrame:
    return checks.submission_checks(submitted_rates(spark, root), load_template(spark, root))


def scenario_checks(spark: SparkSession, root: str) -> DataFrame:
    return checks.scenario_checks(scenario_rates(spark, root), scenario_specs(spark, root))


def strict_prediction_gate(spark: SparkSession, root: str, raise_on_fail: bool = False) -> DataFrame:
    """The price-file gate; with ``raise_on_fail`` a failure ends the job naming the first failing check."""
    report = checks.strict_prediction_gate(submitted_rates(spark, root), load_template(spark, root))
    return checks.raise_on_failure(report) if raise_on_fail else report


def strict_scenario_gate(spark: SparkSession, root: str) -> DataFrame:
    return checks.strict_scenario_gate(scenario_rates(spark, root), scenario_specs(spark, root))


def validate_output_files(spark: SparkSession, root: str, raise_on_fail: bool = False) -> DataFrame:
    """Gate a price file and a scenario file; every subject is reported before any failure is raised."""
    report = checks.validate_output_files(
        submitted_rates(spark, root), load_template(spark, root), scenario_rates(spark, root), scenario_specs(spark, root)
    )
    if raise_on_fail:
        report = report.cache()
        checks.raise_on_failure(report, subject="subject")
    return report
