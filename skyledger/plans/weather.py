"""Field maps of the weather service's documents and the raw tables they feed.

Each entry is ``(column, json path, type)``; paths are relative to the object
they are read from (``location``, an hour element, or ``current``).
"""

from __future__ import annotations

# Location fields repeated on every hourly row, in raw-table order.
LOCATION_FIELDS = [
    ("name", ("name",), "string"),
    ("region", ("region",), "string"),
    ("country", ("country",), "string"),
    ("lat", ("lat",), "double"),
    ("lon", ("lon",), "double"),
    ("tz_id", ("tz_id",), "string"),
    ("localtime_epoch", ("localtime_epoch",), "bigint"),
    ("localtime", ("localtime",), "string"),
]

# The 33 keys read from each hour of a day-of-history document, in raw-table order.
HOUR_FIELDS = [
    ("time", ("time",), "string"),
    ("temp_c", ("temp_c",), "double"),
    ("temp_f", ("temp_f",), "double"),
    ("condition_text", ("condition", "text"), "string"),
    ("condition_icon", ("condition", "icon"), "string"),
    ("wind_mph", ("wind_mph",), "double"),
    ("wind_kph", ("wind_kph",), "double"),
    ("wind_degree", ("wind_degree",), "bigint"),
    ("wind_dir", ("wind_dir",), "string"),
    ("pressure_mb", ("pressure_mb",), "double"),
    ("pressure_in", ("pressure_in",), "double"),
    ("precip_mm", ("precip_mm",), "double"),
    ("precip_in", ("precip_in",), "double"),
    ("snow_cm", ("snow_cm",), "double"),
    ("humidity", ("humidity",), "bigint"),
    ("cloud", ("cloud",), "bigint"),
    ("feelslike_c", ("feelslike_c",), "double"),
    ("feelslike_f", ("feelslike_f",), "double"),
    ("windchill_c", ("windchill_c",), "double"),
    ("windchill_f", ("windchill_f",), "double"),
    ("heatindex_c", ("heatindex_c",), "double"),
    ("heatindex_f", ("heatindex_f",), "double"),
    ("dewpoint_c", ("dewpoint_c",), "double"),
    ("dewpoint_f", ("dewpoint_f",), "double"),
    ("will_it_rain", ("will_it_rain",), "bigint"),
    ("chance_of_rain", ("chance_of_rain",), "bigint"),
    ("will_it_snow", ("will_it_snow",), "bigint"),
    ("chance_of_snow", ("chance_of_snow",), "bigint"),
    ("vis_km", ("vis_km",), "double"),
    ("vis_miles", ("vis_miles",), "double"),
    ("gust_mph", ("gust_mph",), "double"),
    ("gust_kph", ("gust_kph",), "double"),
    ("uv", ("uv",), "double"),
]

# weather_daily: 8 location columns then the 33 hourly ones.
RAW_HOURLY_FIELDS = LOCATION_FIELDS + HOUR_FIELDS
RAW_HOURLY_COLUMNS = [name for name, _, _ in RAW_HOURLY_FIELDS]

# Columns that the schema-agnostic loader gives on every run, whatever keys its documents hold.
GENERIC_HOURLY_FIELDS = RAW_HOURLY_FIELDS + [
    ("time_epoch", ("time_epoch",), "bigint"),
    ("condition_code", ("condition", "code"), "bigint"),
    ("is_day", ("is_day",), "bigint"),
]
GENERIC_HOURLY_COLUMNS = [name for name, _, _ in GENERIC_HOURLY_FIELDS]

# Location fields read from a current-reading document (region is not kept).
CURRENT_LOCATION_FIELDS = [
    ("location_name", ("name",), "string"),
    ("country", ("country",), "string"),
    ("lat", ("lat",), "double"),
    ("lon", ("lon",), "double"),
    ("tz_id", ("tz_id",), "string"),
    ("localtime_epoch", ("localtime_epoch",), "bigint"),
    ("localtime", ("localtime",), "local_time"),
]

# Fields read from ``current``; ``local_time`` marks yyyy-MM-dd H:mm text.
CURRENT_FIELDS = [
    ("temperature_c", ("temp_c",), "double"),
    ("temperature_f", ("temp_f",), "double"),
    ("condition_text", ("condition", "text"), "string"),
    ("condition_code", ("condition", "code"), "int"),
    ("wind_mph", ("wind_mph",), "double"),
    ("wind_kph", ("wind_kph",), "double"),
    ("wind_degree", ("wind_degree",), "int"),
    ("wind_dir", ("wind_dir",), "string"),
    ("pressure_mb", ("pressure_mb",), "double"),
    ("precip_mm", ("precip_mm",), "double"),
    ("humidity", ("humidity",), "int"),
    ("cloud", ("cloud",), "int"),
    ("feelslike_c", ("feelslike_c",), "double"),
    ("feelslike_f", ("feelslike_f",), "double"),
    ("windchill_c", ("windchill_c",), "double"),
    ("windchill_f", ("windchill_f",), "double"),
    ("heatindex_c", ("heatindex_c",), "double"),
    ("heatindex_f", ("heatindex_f",), "double"),
    ("dewpoint_c", ("dewpoint_c",), "double"),
    ("dewpoint_f", ("dewpoint_f",), "double"),
    ("vis_km", ("vis_km",), "double"),
    ("vis_miles", ("vis_miles",), "double"),
    ("uv", ("uv",), "double"),
    ("gust_mph", ("gust_mph",), "double"),
    ("gust_kph", ("gust_kph",), "double"),
    ("last_updated_epoch", ("last_updated_epoch",), "bigint"),
    ("last_updated", ("last_updated",), "local_time"),
]

# Air-quality fields; the two indexes have hyphenated keys in the document.
AIR_QUALITY_FIELDS = [
    ("co", ("co",), "double"),
    ("no2", ("no2",), "double"),
    ("o3", ("o3",), "double"),
    ("so2", ("so2",), "double"),
    ("pm2_5", ("pm2_5",), "double"),
    ("pm10", ("pm10",), "double"),
    ("us_epa_index", ("us-epa-index",), "int"),
    ("gb_defra_index", ("gb-defra-index",), "int"),
]

CURRENT_COLUMNS = [n for n, _, _ in CURRENT_LOCATION_FIELDS + CURRENT_FIELDS]
CURRENT_AQ_COLUMNS = CURRENT_COLUMNS + [n for n, _, _ in AIR_QUALITY_FIELDS]

# Typed current-readings table: serial id then the 42 flattened columns.
# Text limits follow the table's varchar(255) / varchar(50) declarations.
WEATHER_DATA_DDL = (
    "id bigint, location_name varchar(255), country varchar(255), lat double, "
    "lon double, tz_id varchar(255), localtime_epoch bigint, localtime timestamp_ntz, "
    "temperature_c double, temperature_f double, condition_text varchar(255), "
    "condition_code int, wind_mph double, wind_kph double, wind_degree int, "
    "wind_dir varchar(50), pressure_mb double, precip_mm double, humidity int, cloud int, "
    "feelslike_c double, feelslike_f double, windchill_c double, windchill_f double, "
    "heatindex_c double, heatindex_f double, dewpoint_c double, dewpoint_f double, "
    "vis_km double, vis_miles double, uv double, gust_mph double, gust_kph double, "
    "last_updated_epoch bigint, last_updated timestamp_ntz, co double, no2 double, "
    "o3 double, so2 double, pm2_5 double, pm10 double, us_epa_index int, gb_defra_index int"
)
TEXT_LIMITS = {
    "location_name": 255,
    "country": 255,
    "tz_id": 255,
    "condition_text": 255,
    "wind_dir": 50,
}

# Place identity in the raw hourly table.
PLACE = ["name", "lat", "lon", "tz_id", "country"]

# Types of the columns of CSV exports, for those that hold no value.
EXPORT_TYPES = {"lat": "double", "lon": "double", "temp_c": "double", "humidity": "bigint", "pressure_mb": "double",
                "wind_kph": "double", "will_it_rain": "bigint"}
