"""Analytic and data-quality report queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans import hours, reports, revisions, star
from skyledger.sources.tables import read_table


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_daily")


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_data")


def _star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return star.star(_raw(spark, data_dir), numbered=False)


def daily_district_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per place and local day: temperature range and mean, precipitation, rain hours."""
    return reports.daily_district_summary(_raw(spark, data_dir))


def daily_country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and day of the star: facts, districts, mean temperature, humidity."""
    return reports.daily_country_summary(_star(spark, data_dir))


def top_hottest_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten hottest districts per country by mean fact temperature."""
    return reports.top_hottest_districts(_star(spark, data_dir))


def air_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current-reading location and day: EPA index peak and PM2.5 mean and peak."""
    return reports.air_quality_daily(_readings(spark, data_dir))


def hourly_profile_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per place: mean temperature by local hour of day, one column per hour."""
    return reports.hourly_profile_pivot(_raw(spark, data_dir))


def temperature_change_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour-over-hour temperature change per place."""
    return reports.temperature_change_lag(_raw(spark, data_dir))


def rolling_24h_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading: 24-hour trailing mean temperature of its location."""
    return reports.rolling_24h_temperature(_readings(spark, data_dir))


def rain_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal runs of consecutive rainy hours per place."""
    return reports.rain_episodes(_raw(spark, data_dir))


def heat_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive days reaching 30 degrees C per place."""
    return reports.heat_runs(_raw(spark, data_dir))


def condition_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of hours per normalised condition in each country."""
    return reports.condition_share(_raw(spark, data_dir))


def asof_current_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current reading with its place's latest history hour at or before it."""
    return reports.asof_current_to_history(_readings(spark, data_dir), _raw(spark, data_dir))


def approx_distinct_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct places per country and day."""
    return reports.approx_distinct_places(_raw(spark, data_dir))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate temperature percentiles per country."""
    return reports.approx_temperature_quantiles(_raw(spark, data_dir))


def approx_top_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent condition texts."""
    return reports.approx_top_conditions(_raw(spark, data_dir))


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """About one percent of raw hourly rows, the same rows for the same seed."""
    return reports.stratified_sample(_raw(spark, data_dir))


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings more than three standard deviations from their place-hour mean."""
    return reports.temperature_anomalies(_raw(spark, data_dir))


def missing_hours_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place-days lacking some of their 24 hours."""
    return reports.missing_hours_report(_raw(spark, data_dir))


def duplicate_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place-days holding exact duplicate rows."""
    return reports.duplicate_load_report(_raw(spark, data_dir))


def fan_out_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places reported under more than one country."""
    return reports.fan_out_places(_raw(spark, data_dir))


def referential_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unresolved keys and unreached rows across the star."""
    return reports.referential_integrity_check(_star(spark, data_dir))


def unit_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose paired units disagree."""
    return reports.unit_consistency_check(_readings(spark, data_dir))


def canonical_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw hourly rows of each place and hour's latest load only."""
    return hours.canonical_hours(_raw(spark, data_dir))


def complete_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly series of every place from history, filled up with current readings."""
    return hours.complete_hours(_raw(spark, data_dir), _readings(spark, data_dir))


def regular_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly series of every place with the missing hours of short gaps interpolated."""
    return hours.regular_hours(_raw(spark, data_dir))


def history_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly values that changed when a day was fetched again, before and after."""
    return revisions.history_revisions(read_table(spark, data_dir, "history_docs"))
