"""Queries that clean and summarize the hourly readings."""

from pyspark.sql import DataFrame, SparkSession

from hazelot.plans import air_reports
from hazelot.plans.air_readings import clean_readings
from hazelot.queries.dataset import read_table

CATEGORY_SQL = """
CASE WHEN pm25_color_id < 2 THEN 'Very Low' WHEN pm25_color_id < 3 THEN 'Moderate'
     WHEN pm25_color_id < 4 THEN 'High' ELSE 'Very High' END
"""

DATED_READINGS_SQL = rf"""
SELECT *, year(date) AS year, month(date) AS month, day(date) AS day, {CATEGORY_SQL} AS pm25_category
FROM (SELECT * REPLACE (try_cast(date AS DATE) AS date) FROM pm25_readings raw
      WHERE regexp_full_match(raw.date, '\d{{4}}-\d\d?-\d\d?'))
WHERE date BETWEEN DATE '1677-09-22' AND DATE '2262-04-11'
"""

FEATURE_ROWS_SQL = rf"""
SELECT *, (date + try_cast(time AS TIME)) AT TIME ZONE 'UTC' AS event_ts FROM ({DATED_READINGS_SQL})
WHERE station_id IS NOT NULL AND regexp_full_match(time, '([01]\d|2[0-3]):[0-5]\d')
"""

CLEANED_READINGS_SQL = f"SELECT * EXCLUDE (arrived_at) FROM ({DATED_READINGS_SQL})"


def cleaned_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings with a valid date, adding date parts and the pollution category."""
    return clean_readings(_load_readings(spark, data_dir)).drop("arrived_at")


STATION_DIRECTORY_SQL = f"""
SELECT station_id, name_th, name_en, area_th, area_en, station_type, lat, long,
       min(event_ts) OVER station AS first_seen, max(event_ts) OVER station AS last_seen,
       count(*) OVER station AS readings
FROM (SELECT DISTINCT * FROM ({FEATURE_ROWS_SQL}))
WINDOW station AS (PARTITION BY station_id)
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY event_ts DESC, arrived_at DESC, reading_id DESC) = 1
"""


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest names, area and coordinates, and the time range of its readings."""
    return air_reports.station_directory(_load_readings(spark, data_dir))


DAILY_STATION_SUMMARY_SQL = f"""
SELECT station_id, date, count(*) AS readings, count(measure) AS measured, avg(measure) AS mean_value,
       max(measure) AS max_value, max(pm25_aqi) FILTER (pm25_aqi >= 0) AS max_aqi
FROM (SELECT DISTINCT *, CASE WHEN isfinite(pm25_value) AND pm25_value >= 0 THEN pm25_value END AS measure
      FROM ({DATED_READINGS_SQL}))
GROUP BY station_id, date
"""


def daily_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reading counts, mean and max PM2.5, and max AQI per station and day."""
    return air_reports.daily_station_summary(_load_readings(spark, data_dir))


MONTHLY_CATEGORY_SHARE_SQL = f"""
SELECT area_en, year, month, pm25_category, count(*) AS readings,
       count(*) FILTER (pm25_color_id IS NULL) AS without_color,
       count(*) / sum(count(*)) OVER (PARTITION BY area_en, year, month) AS share
FROM (SELECT DISTINCT * FROM ({DATED_READINGS_SQL}))
GROUP BY area_en, year, month, pm25_category
"""


def monthly_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each pollution category per area and month."""
    return air_reports.monthly_category_share(_load_readings(spark, data_dir))


WORST_STATIONS_SQL = f"""
SELECT year, month, row_number() OVER (PARTITION BY year, month ORDER BY very_high_hours DESC, station_id) AS rank,
       station_id, very_high_hours
FROM (SELECT year, month, station_id, count(DISTINCT (date, time[:2])) AS very_high_hours
      FROM ({FEATURE_ROWS_SQL}) WHERE pm25_color_id >= 4 GROUP BY year, month, station_id)
QUALIFY rank <= 10
"""


def worst_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stations per month, ranked by hours in the highest pollution category."""
    return air_reports.worst_stations(_load_readings(spark, data_dir))


STATION_GAPS_SQL = f"""
SELECT *, (epoch_us(first_after) - epoch_us(last_before)) // 60000000 AS gap_minutes
FROM (SELECT station_id, lag(event_ts) OVER (PARTITION BY station_id ORDER BY event_ts) AS last_before,
             event_ts AS first_after
      FROM ({FEATURE_ROWS_SQL}))
WHERE gap_minutes > 60
"""


def station_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than an hour in each station's time series."""
    return air_reports.station_gaps(_load_readings(spark, data_dir))


VERY_HIGH_EPISODES_SQL = f"""
WITH hourly AS (
    SELECT station_id, (date + to_hours(time[:2]::INT)) AT TIME ZONE 'UTC' AS hour,
           max(pm25_value) FILTER (isfinite(pm25_value)) AS peak
    FROM ({FEATURE_ROWS_SQL}) WHERE pm25_color_id >= 4 GROUP BY ALL),
marked AS (
    SELECT *, lag(hour) OVER (PARTITION BY station_id ORDER BY hour) IS DISTINCT FROM hour - INTERVAL 1 HOUR AS opens
    FROM hourly)
SELECT station_id, min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS hours, max(peak) AS peak_value
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY station_id ORDER BY hour) AS episode FROM marked)
GROUP BY station_id, episode
"""


def very_high_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's episodes of consecutive hours in the highest pollution category."""
    return air_reports.very_high_episodes(_load_readings(spark, data_dir))


QUALITY_PROFILE_SQL = rf"""
SELECT source_file, count(*) AS rows_total, count(DISTINCT reading_id) AS readings,
       count(DISTINCT reading_id)
           FILTER (reading_id NOT IN (SELECT reading_id FROM ({DATED_READINGS_SQL}))) AS bad_date,
       count(DISTINCT reading_id) FILTER (regexp_full_match(time, '([01]\d|2[0-3]):[0-5]\d') IS NOT TRUE) AS bad_time,
       count(DISTINCT reading_id) FILTER (station_id IS NULL) AS no_station,
       count(DISTINCT reading_id) FILTER (pm25_color_id IS NULL) AS no_color,
       count(DISTINCT reading_id) FILTER ((isfinite(pm25_value) AND pm25_value >= 0) IS NOT TRUE) AS bad_value
FROM pm25_readings GROUP BY source_file
"""


def quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile data quality per source file: duplicate, dropped and suspect readings."""
    return air_reports.quality_profile(_load_readings(spark, data_dir))


def value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and upper percentiles of PM2.5 per station and month."""
    return air_reports.value_quantiles(_load_readings(spark, data_dir))


def daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of stations and (station, time) pairs per day."""
    return air_reports.daily_coverage(_load_readings(spark, data_dir))


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pm25_readings")
