"""The same queries written as plain SQL for DuckDB, for cross-engine checks.

Each constant computes what the same-named Spark query returns, over the raw
tables registered as views under their table names.  Doubles inside keys
print without a trailing ``.0`` (DuckDB already prints 0.0005 and 85.3167
plainly), matching the key rule of the Spark side.
"""

from skyledger.plans.weather import RAW_HOURLY_COLUMNS

_TIME = "strptime(time, '%Y-%m-%d %H:%M')"


def _num(c: str) -> str:
    return f"coalesce(regexp_replace(CAST({c} AS VARCHAR), '\\.0$', ''), '')"


STG_WEATHER_DATA = f"""
SELECT name, lat, lon, tz_id, country, temp_c, humidity, pressure_mb, wind_kph,
       condition_text, {_TIME} AS time_recorded
FROM weather_daily
"""

DISTINCT_COUNTRIES = "SELECT DISTINCT country FROM weather_daily"

DISTINCT_LOCATIONS = "SELECT DISTINCT name AS district, lat, lon, tz_id, country FROM weather_daily"

DIM_COUNTRY = """
SELECT md5(coalesce(country, '')) AS country_id, country
FROM (SELECT DISTINCT country FROM weather_daily)
"""

DIM_DISTRICT = f"""
WITH b AS (SELECT DISTINCT name AS district, lat, lon, tz_id, country
           FROM weather_daily WHERE country IS NOT NULL)
SELECT md5(concat_ws('-', coalesce(district, ''), {_num('lat')}, {_num('lon')},
                     coalesce(tz_id, ''), md5(country))) AS district_id,
       district, lat, lon, tz_id, md5(country) AS country_id
FROM b
"""

FACT_WEATHER_DATA = f"""
WITH s AS ({STG_WEATHER_DATA}), d AS ({DIM_DISTRICT})
SELECT CAST(row_number() OVER (ORDER BY s.time_recorded, d.district_id, s.temp_c, s.humidity,
                                s.pressure_mb, s.wind_kph, s.condition_text) AS BIGINT) AS id,
       d.district_id, s.temp_c, s.humidity, s.pressure_mb, s.wind_kph, s.condition_text,
       s.time_recorded
FROM s JOIN d ON s.name = d.district AND s.lat = d.lat AND s.lon = d.lon AND s.tz_id = d.tz_id
"""

GLOBAL_ROW_NUMBER = f"""
SELECT CAST(row_number() OVER (ORDER BY time_recorded, name, lat, lon, tz_id, country, temp_c,
                               humidity, pressure_mb, wind_kph, condition_text) AS BIGINT) AS rn,
       *
FROM ({STG_WEATHER_DATA})
"""

DAILY_DISTRICT_SUMMARY = f"""
SELECT name, lat, lon, tz_id, country, CAST({_TIME} AS DATE) AS day,
       count(*) AS hours, min(temp_c) AS min_temp_c, max(temp_c) AS max_temp_c,
       avg(temp_c) AS avg_temp_c, sum(precip_mm) AS precip_mm,
       count(*) FILTER (WHERE will_it_rain = 1) AS rain_hours
FROM weather_daily WHERE time IS NOT NULL
GROUP BY name, lat, lon, tz_id, country, day
"""

AIR_QUALITY_DAILY = """
SELECT location_name, lat, lon, tz_id, CAST(last_updated AS DATE) AS day,
       count(*) AS readings, max(us_epa_index) AS max_us_epa_index,
       avg(pm2_5) AS avg_pm2_5, max(pm2_5) AS max_pm2_5
FROM weather_data WHERE pm2_5 IS NOT NULL
GROUP BY location_name, lat, lon, tz_id, day
"""

CONDITION_SHARE = """
SELECT country, lower(trim(condition_text)) AS condition, count(*) AS hours,
       count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM weather_daily GROUP BY country, condition
"""

MISSING_HOURS_REPORT = """
SELECT name, country, lat, lon, tz_id, substr(time, 1, 10) AS date,
       count(DISTINCT substr(time, 12, 2)) AS hours_present,
       24 - count(DISTINCT substr(time, 12, 2)) AS missing
FROM weather_daily WHERE time IS NOT NULL
GROUP BY name, country, lat, lon, tz_id, date
HAVING count(DISTINCT substr(time, 12, 2)) < 24
"""

DUPLICATE_LOAD_REPORT = """
WITH c AS (SELECT r.*, count(*) AS copies
           FROM (SELECT *, substr(time, 1, 10) AS date FROM weather_daily) r GROUP BY ALL)
SELECT name, country, lat, lon, tz_id, date, CAST(sum(copies) AS BIGINT) AS "rows",
       CAST(sum(copies) - count(*) AS BIGINT) AS extra
FROM c GROUP BY name, country, lat, lon, tz_id, date
HAVING sum(copies) - count(*) > 0
"""

FAN_OUT_PLACES = f"""
WITH s AS ({STG_WEATHER_DATA}), d AS ({DIM_DISTRICT}),
p AS (SELECT name, lat, lon, tz_id, count(DISTINCT country) AS countries,
             count(*) AS observations
      FROM weather_daily
      WHERE name IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND tz_id IS NOT NULL
      GROUP BY name, lat, lon, tz_id HAVING count(DISTINCT country) > 1),
f AS (SELECT s.name, s.lat, s.lon, s.tz_id, count(*) AS facts
      FROM s JOIN d ON s.name = d.district AND s.lat = d.lat AND s.lon = d.lon AND s.tz_id = d.tz_id
      GROUP BY s.name, s.lat, s.lon, s.tz_id)
SELECT p.*, f.facts FROM p JOIN f USING (name, lat, lon, tz_id)
"""

HEAT_RUNS = f"""
WITH d AS (SELECT name, lat, lon, tz_id, country, CAST({_TIME} AS DATE) AS day, max(temp_c) AS mx
           FROM weather_daily WHERE time IS NOT NULL AND temp_c IS NOT NULL
           GROUP BY name, lat, lon, tz_id, country, day HAVING max(temp_c) >= 30),
g AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY name, lat, lon, tz_id, country
                                              ORDER BY day) AS INTEGER) AS grp FROM d)
SELECT name, lat, lon, tz_id, country, min(day) AS start_day, count(*) AS days,
       max(mx) AS peak_temp_c
FROM g GROUP BY name, lat, lon, tz_id, country, grp
"""

RAIN_EPISODES = f"""
WITH r AS (SELECT DISTINCT * FROM weather_daily WHERE time IS NOT NULL),
h AS (SELECT name, lat, lon, tz_id, country, time,
             max(CASE WHEN will_it_rain = 1 THEN 1 ELSE 0 END) AS rainy, max(precip_mm) AS p,
             CAST(epoch({_TIME}) / 3600 AS BIGINT) AS step
      FROM r GROUP BY name, lat, lon, tz_id, country, time),
g AS (SELECT *, step - row_number() OVER (PARTITION BY name, lat, lon, tz_id, country
                                          ORDER BY step) AS grp
      FROM h WHERE rainy = 1)
SELECT name, lat, lon, tz_id, country, arg_min(time, step) AS start_time,
       arg_max(time, step) AS end_time, count(*) AS hours, sum(p) AS precip_mm
FROM g GROUP BY name, lat, lon, tz_id, country, grp
"""

TEMPERATURE_CHANGE_LAG = f"""
WITH r AS (SELECT DISTINCT * FROM weather_daily
           WHERE time IS NOT NULL AND lat IS NOT NULL AND tz_id IS NOT NULL),
h AS (SELECT name, lat, lon, tz_id, country, time, avg(temp_c) AS temp_c, {_TIME} AS ts
      FROM r GROUP BY name, lat, lon, tz_id, country, time)
SELECT name, lat, lon, tz_id, country, time, temp_c, lag(time) OVER w AS prev_time,
       temp_c - lag(temp_c) OVER w AS delta
FROM h WINDOW w AS (PARTITION BY name, lat, lon, tz_id, country ORDER BY ts)
"""

ROLLING_24H_TEMPERATURE = """
SELECT id, avg(temperature_c) OVER w AS avg_24h, count(*) OVER w AS n_24h
FROM weather_data
WINDOW w AS (PARTITION BY location_name, lat, lon, tz_id ORDER BY last_updated
             RANGE BETWEEN INTERVAL 86399 SECONDS PRECEDING AND CURRENT ROW)
"""

UNIT_CONSISTENCY_CHECK = """
SELECT id, pairs FROM (
  SELECT id, CAST(
      (CASE WHEN abs(temperature_f - (temperature_c * 9 / 5 + 32)) > 0.15 THEN 1 ELSE 0 END)
    + (CASE WHEN abs(feelslike_f - (feelslike_c * 9 / 5 + 32)) > 0.15 THEN 1 ELSE 0 END)
    + (CASE WHEN abs(windchill_f - (windchill_c * 9 / 5 + 32)) > 0.15 THEN 1 ELSE 0 END)
    + (CASE WHEN abs(heatindex_f - (heatindex_c * 9 / 5 + 32)) > 0.15 THEN 1 ELSE 0 END)
    + (CASE WHEN abs(dewpoint_f - (dewpoint_c * 9 / 5 + 32)) > 0.15 THEN 1 ELSE 0 END)
    + (CASE WHEN abs(wind_mph - wind_kph / 1.609344) > 0.15 THEN 1 ELSE 0 END)
    + (CASE WHEN abs(gust_mph - gust_kph / 1.609344) > 0.15 THEN 1 ELSE 0 END) AS INTEGER) AS pairs
  FROM weather_data) WHERE pairs > 0
"""

ASOF_CURRENT_TO_HISTORY = f"""
WITH h AS (SELECT name, lat, lon, tz_id, {_TIME} AS ts, max(temp_c) AS t
           FROM weather_daily WHERE time IS NOT NULL GROUP BY name, lat, lon, tz_id, ts)
SELECT w.id, h.ts AS hist_time, h.t AS hist_temp_c, w.temperature_c
FROM weather_data w ASOF LEFT JOIN h
  ON w.location_name = h.name AND w.lat = h.lat AND w.lon = h.lon AND w.tz_id = h.tz_id
 AND w.last_updated >= h.ts
"""

CANONICAL_HOURS = f"""
SELECT * EXCLUDE (choice)
FROM (SELECT *, row_number() OVER (
        PARTITION BY name, lat, lon, tz_id, time
        ORDER BY {', '.join(f'"{c}" DESC NULLS LAST' for c in ['localtime_epoch', *RAW_HOURLY_COLUMNS])}) AS choice
      FROM weather_daily WHERE time IS NOT NULL)
WHERE choice = 1
"""

COMPLETE_HOURS = f"""
WITH history AS (
    SELECT name, lat, lon, tz_id, country, {_TIME} AS time_recorded, 'history' AS source,
           temp_c, humidity, pressure_mb, wind_kph, condition_text
    FROM ({CANONICAL_HOURS})),
current AS (
    SELECT location_name AS name, lat, lon, tz_id, country, date_trunc('hour', last_updated) AS time_recorded,
           'current' AS source, temperature_c AS temp_c, humidity, pressure_mb, wind_kph, condition_text
    FROM weather_data
    QUALIFY row_number() OVER (PARTITION BY location_name, lat, lon, tz_id, date_trunc('hour', last_updated)
                               ORDER BY last_updated DESC, id DESC) = 1)
SELECT * FROM history
UNION ALL
SELECT * FROM current c
WHERE NOT EXISTS (FROM history h WHERE h.name IS NOT DISTINCT FROM c.name AND h.lat IS NOT DISTINCT FROM c.lat
                  AND h.lon IS NOT DISTINCT FROM c.lon AND h.tz_id IS NOT DISTINCT FROM c.tz_id
                  AND h.time_recorded = c.time_recorded)
"""

REGULAR_HOURS = f"""
WITH known AS (
    SELECT name, lat, lon, tz_id, {_TIME} AS time_recorded, temp_c, humidity::DOUBLE AS humidity, pressure_mb, wind_kph
    FROM ({CANONICAL_HOURS})),
followed AS (
    SELECT *, lead(known) OVER (PARTITION BY name, lat, lon, tz_id ORDER BY time_recorded) AS after FROM known)
SELECT name, lat, lon, tz_id, time_recorded, false AS filled, temp_c, humidity, pressure_mb, wind_kph FROM known
UNION ALL
SELECT name, lat, lon, tz_id, moment, true, temp_c + (after.temp_c - temp_c) * part, humidity + (after.humidity - humidity) * part,
       pressure_mb + (after.pressure_mb - pressure_mb) * part, wind_kph + (after.wind_kph - wind_kph) * part
FROM (SELECT *, epoch(moment - time_recorded) / epoch(after.time_recorded - time_recorded) AS part
      FROM (SELECT *, unnest(range(time_recorded + INTERVAL 1 HOUR, after.time_recorded, INTERVAL 1 HOUR)) AS moment
            FROM followed WHERE after.time_recorded < time_recorded + INTERVAL 24 HOUR))
"""

CURRENT_STAR = f"""
WITH stg_places AS (
    SELECT name, lat, lon, tz_id, country FROM weather_daily
    UNION SELECT location_name, lat, lon, tz_id, country FROM weather_data),
districts AS ({DIM_DISTRICT.replace("weather_daily", "stg_places")})
SELECT r.id, d.district_id, r.temperature_c, r.humidity, r.pressure_mb, r.wind_kph, r.condition_text, r.last_updated,
       r.co, r.no2, r.o3, r.so2, r.pm2_5, r.pm10, r.us_epa_index, r.gb_defra_index
FROM weather_data r JOIN districts d ON r.location_name = d.district AND r.lat = d.lat AND r.lon = d.lon AND r.tz_id = d.tz_id
"""
