"""Analytic and data-quality reports over the raw tables and the star.

Every report is a DataFrame expression: aggregations pre-aggregate map-side,
and ordered computations first reduce to at most one row per place and hour
or day before any per-place window, so a place that dominates the feed adds
rows to a partial aggregate, not to a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import cast_timestamp, epoch_to_local_time
from skyledger.operators import series
from skyledger.plans.weather import PLACE, RAW_HOURLY_COLUMNS

CURRENT_PLACE = ["location_name", "lat", "lon", "tz_id"]


def _timed(raw: DataFrame) -> DataFrame:
    """Raw hourly rows with a time, plus the parsed ``_ts``."""
    return raw.where(F.col("time").isNotNull()).withColumn("_ts", cast_timestamp(F.col("time")))


def daily_district_summary(raw: DataFrame) -> DataFrame:
    """Per place and local day: hours, min/max/mean temperature, rain."""
    return (_timed(raw).withColumn("day", F.to_date("_ts"))
            .groupBy(*PLACE, "day")
            .agg(F.count(F.lit(1)).alias("hours"),
                 F.min("temp_c").alias("min_temp_c"),
                 F.max("temp_c").alias("max_temp_c"),
                 F.avg("temp_c").alias("avg_temp_c"),
                 F.sum("precip_mm").alias("precip_mm"),
                 F.count_if(F.col("will_it_rain") == 1).alias("rain_hours")))


def _facts_with_country(models: dict[str, DataFrame]) -> DataFrame:
    facts = models["fact_weather_data"]
    districts = models["dim_district"].select("district_id", "district", "country_id")
    countries = models["dim_country"].select("country_id", "country")
    return facts.join(districts, "district_id").join(countries, "country_id")


def daily_country_summary(models: dict[str, DataFrame]) -> DataFrame:
    """Per country and day of the star: facts, districts, mean temperature, humidity."""
    return (_facts_with_country(models)
            .withColumn("day", F.to_date("time_recorded"))
            .groupBy("country", "day")
            .agg(F.count(F.lit(1)).alias("facts"),
                 F.count_distinct("district_id").alias("districts"),
                 F.avg("temp_c").alias("avg_temp_c"),
                 F.avg("humidity").cast("double").alias("avg_humidity")))


def top_hottest_districts(models: dict[str, DataFrame], top: int = 10) -> DataFrame:
    """Per country, the ``top`` districts by mean fact temperature."""
    per_district = (_facts_with_country(models)
                    .groupBy("country", "district_id", "district")
                    .agg(F.avg("temp_c").alias("avg_temp_c"))
                    .where(F.col("avg_temp_c").isNotNull()))
    w = Window.partitionBy("country").orderBy(F.col("avg_temp_c").desc(), F.col("district_id"))
    return (per_district.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= top)
            .select("country", "rank", "district_id", "district", "avg_temp_c"))


def air_quality_daily(readings: DataFrame) -> DataFrame:
    """Per current-reading location and day: air-quality peaks and means."""
    return (readings.where(F.col("pm2_5").isNotNull())
            .withColumn("day", F.to_date("last_updated"))
            .groupBy(*CURRENT_PLACE, "day")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.max("us_epa_index").alias("max_us_epa_index"),
                 F.avg("pm2_5").alias("avg_pm2_5"),
                 F.max("pm2_5").alias("max_pm2_5")))


def hourly_profile_pivot(raw: DataFrame) -> DataFrame:
    """Per place, mean temperature for each local hour of day in columns h00..h23."""
    hours = list(range(24))
    pivoted = (_timed(raw).withColumn("_h", F.hour("_ts"))
               .groupBy(*PLACE).pivot("_h", hours).agg(F.avg("temp_c")))
    return pivoted.select(*PLACE, *[F.col(str(h)).alias(f"h{h:02d}") for h in hours])


def temperature_change_lag(raw: DataFrame) -> DataFrame:
    """Hour-over-hour change of the mean temperature per place."""
    hourly = (_timed(raw.distinct())
              .where(F.col("lat").isNotNull() & F.col("tz_id").isNotNull())
              .groupBy(*PLACE, "time")
              .agg(F.avg("temp_c").alias("temp_c"), F.first("_ts").alias("_ts"))
              .withColumn("_day", F.to_date("_ts")))
    lagged = series.previous_in_group(hourly, PLACE, "_ts", "_day", ["time", "temp_c"])
    return lagged.select(*PLACE, "time", "temp_c",
                         F.col("prev_time"),
                         (F.col("temp_c") - F.col("prev_temp_c")).alias("delta"))


def rolling_24h_temperature(readings: DataFrame) -> DataFrame:
    """Per reading: mean temperature and count over its location's last 24 hours."""
    base = readings.select("id", *CURRENT_PLACE, "last_updated", "temperature_c")
    rolled = series.trailing_mean(base, CURRENT_PLACE, "last_updated", "temperature_c",
                                  86400, "avg_24h", "n_24h")
    return rolled.select("id", "avg_24h", "n_24h")


def rain_episodes(raw: DataFrame) -> DataFrame:
    """Maximal runs of consecutive rainy hours per place."""
    hourly = (_timed(raw.distinct())
              .groupBy(*PLACE, "time")
              .agg(F.max((F.col("will_it_rain") == 1).cast("int")).alias("_rainy"),
                   F.max("precip_mm").alias("precip_mm"),
                   F.first("_ts").alias("_ts"))
              .where(F.col("_rainy") == 1)
              .withColumn("_step", series.ntz_hours(F.col("_ts"))))
    return (series.runs(hourly, PLACE, "_step")
            .groupBy(*PLACE, "_run")
            .agg(F.min_by("time", "_step").alias("start_time"),
                 F.max_by("time", "_step").alias("end_time"),
                 F.count(F.lit(1)).alias("hours"),
                 F.sum("precip_mm").alias("precip_mm"))
            .drop("_run"))


def heat_runs(raw: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Maximal runs of consecutive days whose maximum temperature reaches ``threshold``."""
    daily = (_timed(raw).where(F.col("temp_c").isNotNull())
             .withColumn("_day", F.to_date("_ts"))
             .groupBy(*PLACE, "_day").agg(F.max("temp_c").alias("_max"))
             .where(F.col("_max") >= threshold)
             .withColumn("_step", F.unix_date("_day")))
    return (series.runs(daily, PLACE, "_step")
            .groupBy(*PLACE, "_run")
            .agg(F.min("_day").alias("start_day"),
                 F.count(F.lit(1)).alias("days"),
                 F.max("_max").alias("peak_temp_c"))
            .drop("_run"))


def condition_share(raw: DataFrame) -> DataFrame:
    """Share of hours per normalised condition (trimmed, lower-cased) per country."""
    counts = (raw.withColumn("condition", F.lower(F.trim(F.col("condition_text"))))
              .groupBy("country", "condition").agg(F.count(F.lit(1)).alias("hours")))
    total = Window.partitionBy("country")
    return counts.withColumn("share", F.col("hours") / F.sum("hours").over(total))


def asof_current_to_history(readings: DataFrame, raw: DataFrame) -> DataFrame:
    """Each current reading with the latest history hour of its place at or before it."""
    hist = (_timed(raw)
            .groupBy(F.col("name").alias("location_name"), "lat", "lon", "tz_id", "_ts")
            .agg(F.max("temp_c").alias("hist_temp_c"))
            .withColumnRenamed("_ts", "hist_time"))
    left = readings.select("id", *CURRENT_PLACE, "last_updated", "temperature_c")
    joined = series.asof_latest(left, hist, CURRENT_PLACE, "last_updated", "hist_time",
                                ["hist_temp_c"])
    return joined.select("id", "hist_time", "hist_temp_c", "temperature_c")


def approx_distinct_places(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct places per country and day."""
    return (_timed(raw).withColumn("day", F.to_date("_ts"))
            .groupBy("country", "day")
            .agg(F.approx_count_distinct(F.struct("name", "lat", "lon", "tz_id"), rsd)
                 .alias("places")))


def approx_temperature_quantiles(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th temperature percentiles per country."""
    q = F.percentile_approx("temp_c", [0.05, 0.5, 0.95], accuracy)
    return (raw.where(F.col("temp_c").isNotNull())
            .groupBy("country").agg(q.alias("_q"))
            .select("country", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p95")))


SKETCHED = 10_000  # texts in a sketch


def approx_top_conditions(raw: DataFrame, top: int = 10) -> DataFrame:
    """Most frequent condition texts with their estimated number of rows.

    Each task keeps a sketch of ``SKETCHED`` texts at most, however many there
    are, and only the sketches are merged.  An estimate is off by far less than a
    hundredth of all rows.
    """
    found = raw.where(F.col("condition_text").isNotNull()).agg(
        F.expr(f"approx_top_k(condition_text, {top}, {SKETCHED})").alias("texts"))
    return found.select(F.inline("texts").alias("condition_text", "hours"))


def stratified_sample(raw: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each raw row independently with probability ``fraction``.

    ``raw`` is read from files.  The choice hangs on a row's file and place in
    it, so the same seed keeps the same rows however the files are split.
    """
    place = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    return raw.where(F.pmod(place, F.lit(1_000_000_007)) < F.lit(int(fraction * 1_000_000_007)))


def temperature_anomalies(raw: DataFrame, min_rows: int = 5, z_max: float = 3.0) -> DataFrame:
    """Rows more than ``z_max`` population standard deviations from their
    place's mean for that hour of day (groups of at least ``min_rows`` rows)."""
    rows = (_timed(raw.distinct()).where(F.col("temp_c").isNotNull())
            .withColumn("_h", F.hour("_ts")))
    stats = (rows.groupBy(*PLACE, "_h")
             .agg(F.avg("temp_c").alias("_mean"), F.stddev_pop("temp_c").alias("_sd"),
                  F.count(F.lit(1)).alias("_n"))
             .where((F.col("_n") >= min_rows) & (F.col("_sd") > 0)))
    r, st = rows.alias("r"), stats.alias("s")
    joined = r.join(st, [F.col(f"r.{c}").eqNullSafe(F.col(f"s.{c}")) for c in [*PLACE, "_h"]])
    z = (F.col("r.temp_c") - F.col("s._mean")) / F.col("s._sd")
    return (joined.where(F.abs(F.col("r.temp_c") - F.col("s._mean")) > z_max * F.col("s._sd"))
            .select(*[F.col(f"r.{c}").alias(c) for c in PLACE], F.col("r.time").alias("time"),
                    F.col("r.temp_c").alias("temp_c"), z.alias("z")))


def missing_hours_report(raw: DataFrame) -> DataFrame:
    """Place-days with fewer than 24 distinct hours."""
    return (raw.where(F.col("time").isNotNull())
            .withColumn("date", F.substring("time", 1, 10))
            .groupBy("name", "country", "lat", "lon", "tz_id", "date")
            .agg(F.count_distinct(F.substring("time", 12, 2)).alias("hours_present"))
            .where(F.col("hours_present") < 24)
            .withColumn("missing", 24 - F.col("hours_present")))


def duplicate_load_report(raw: DataFrame) -> DataFrame:
    """Place-days holding exact duplicate rows: all rows and the extra copies."""
    per_row = (raw.withColumn("date", F.substring("time", 1, 10))
               .groupBy(*RAW_HOURLY_COLUMNS, "date").agg(F.count(F.lit(1)).alias("_copies")))
    return (per_row.groupBy("name", "country", "lat", "lon", "tz_id", "date")
            .agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("_distinct"))
            .withColumn("extra", F.col("rows") - F.col("_distinct"))
            .where(F.col("extra") > 0)
            .drop("_distinct"))


def fan_out_places(raw: DataFrame) -> DataFrame:
    """Places under more than one country and the facts they multiply into.

    A staging row joins every district of its (name, lat, lon, tz_id), one
    per distinct non-NULL country, so the place yields observations x
    countries facts.
    """
    places = raw.where(F.col("name").isNotNull() & F.col("lat").isNotNull()
                       & F.col("lon").isNotNull() & F.col("tz_id").isNotNull())
    return (places.groupBy("name", "lat", "lon", "tz_id")
            .agg(F.count_distinct("country").alias("countries"),
                 F.count(F.lit(1)).alias("observations"))
            .where(F.col("countries") > 1)
            .withColumn("facts", F.col("observations") * F.col("countries")))


def referential_integrity_check(models: dict[str, DataFrame]) -> DataFrame:
    """Counts of unresolved keys and unreached rows across the star."""
    stg, countries = models["stg_weather_data"], models["dim_country"]
    districts, facts = models["dim_district"], models["fact_weather_data"]

    def count_as(df: DataFrame, check: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("count")).select(F.lit(check).alias("check"), "count")

    reached = districts.select(F.col("district").alias("name"), "lat", "lon", "tz_id")
    return (count_as(facts.join(districts, "district_id", "left_anti"), "fact_district_missing")
            .unionByName(count_as(districts.join(countries, "country_id", "left_anti"),
                                  "district_country_missing"))
            .unionByName(count_as(stg.join(reached, ["name", "lat", "lon", "tz_id"], "left_anti"),
                                  "staging_without_fact"))
            .unionByName(count_as(countries.join(districts, "country_id", "left_anti"),
                                  "country_without_district")))


def unit_consistency_check(readings: DataFrame, tolerance: float = 0.15) -> DataFrame:
    """Readings whose paired units disagree, with the number of such pairs."""
    temps = ["temperature", "feelslike", "windchill", "heatindex", "dewpoint"]
    checks = [F.abs(F.col(f"{t}_f") - (F.col(f"{t}_c") * 9 / 5 + 32)) > tolerance for t in temps]
    checks += [F.abs(F.col(f"{s}_mph") - F.col(f"{s}_kph") / 1.609344) > tolerance
               for s in ["wind", "gust"]]
    pairs = sum(F.coalesce(c.cast("int"), F.lit(0)) for c in checks)
    return (readings.select("id", pairs.cast("int").alias("pairs"))
            .where(F.col("pairs") > 0))


def epoch_local_times(readings: DataFrame) -> DataFrame:
    """Both epochs of each reading as wall-clock time of its own zone."""
    return readings.select(
        "id",
        epoch_to_local_time(F.col("localtime_epoch"), F.col("tz_id")).alias("local_from_epoch"),
        epoch_to_local_time(F.col("last_updated_epoch"), F.col("tz_id")).alias("updated_from_epoch"))


#: Reasons for rejection in the order in which documents and lines are checked.
CHECK_ORDER = ["status", "malformed_json", "missing_location_key", "no_forecastday", "missing_hour_key", "missing_key", "bad_time",
               "too_many_fields"]


def rejects_by_day(tables: list[DataFrame]) -> DataFrame:
    """How many documents or lines the quarantine tables hold per source, reason and landing day.

    One that several loaders rejected for different reasons counts once, under
    the first check that it failed.
    """
    keys = ["source", "doc_id", "file_id", "line_no"]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    order = F.array_position(F.array(*map(F.lit, CHECK_ORDER)), F.col("reason"))
    return (rows.groupBy(*keys).agg(F.min_by(F.struct("reason", "day"), F.struct(order, "day")).alias("first"))
            .groupBy("source", "first.reason", "first.day").agg(F.count(F.lit(1)).alias("rejected")))
