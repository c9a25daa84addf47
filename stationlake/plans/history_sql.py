"""Reference SQL for the observation-hour history plans (DuckDB, same tables).

Each constant states what the plan of the same name in
:mod:`stationlake.plans.history` returns with the default parameters of
:mod:`stationlake.jobs`.
"""

_READINGS = ("lat", "lon", "t_min", "t_max", "precip_mm", "precip_dur_min", "wind_speed",
             "wind_dir", "humidity_min", "humidity_max", "pressure_hpa", "visibility_m")
_RANGE = _READINGS[2:]


def _mean(c: str) -> str:
    return f"CAST(sum(CAST({c} AS DECIMAL(38,6))) AS DOUBLE) / count({c})"


_LATEST = ",\n  ".join(
    f"arg_max({c}, (ingest_time, seq)) FILTER (WHERE isfinite({c})) AS {c}" for c in _READINGS)

# One row per station-hour; per reading the finite value of the latest row.
HOURLY_UPSERT = f"""
SELECT station, obs_time,
  {_LATEST},
  count(*) AS versions, max(ingest_time) AS last_ingest_time
FROM observations
WHERE measurement = 'meteo' AND station IS NOT NULL AND obs_time IS NOT NULL
GROUP BY station, obs_time
"""

REPLAYED_OBSERVATIONS = """
SELECT station, obs_time, count(*) AS copies, count(DISTINCT seq) AS distinct_seq,
       min(ingest_time) AS first_ingest, max(ingest_time) AS last_ingest
FROM observations
WHERE measurement = 'meteo' AND station IS NOT NULL AND obs_time IS NOT NULL
GROUP BY station, obs_time HAVING count(*) >= 2
"""

_MERGED_IN_RANGE = f"""
SELECT * FROM ({HOURLY_UPSERT})
WHERE obs_time >= TIMESTAMPTZ '2015-01-01 00:00:00+00'
  AND obs_time <  TIMESTAMPTZ '2016-01-01 00:00:00+00'
"""

STATION_RECAP_OBS_AXIS = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS field, {_mean(c)} AS mean, min({c}) AS min, max({c}) AS max, "
    f"count({c}) AS n FROM ({_MERGED_IN_RANGE}) WHERE station = 'VALDEROC AERO' "
    f"HAVING count({c}) > 0" for c in _RANGE)

MEAN_TMIN_MAP_OBS_AXIS = f"""
SELECT station, lat, lon, t_min,
  CASE WHEN t_min IS NOT NULL THEN least(greatest((t_min + 20) / 60, 0.0), 1.0) END AS t_min_pos,
  coalesce(CAST(CAST(round(CAST(CAST(t_min AS VARCHAR) AS DECIMAL(38,18)), 1) AS DECIMAL(38,1)) AS VARCHAR) || ' °C', '-') AS t_min_label
FROM (
  SELECT station, {_mean('lat')} AS lat, {_mean('lon')} AS lon, {_mean('t_min')} AS t_min
  FROM ({_MERGED_IN_RANGE}) GROUP BY station
  HAVING count(lat) > 0 OR count(lon) > 0 OR count(t_min) > 0
)
"""

# Runs of missing hours between two reported hours of the same station.
STATION_HOUR_GAPS = """
WITH hours AS (
  SELECT DISTINCT station, date_trunc('hour', obs_time) AS hour
  FROM observations
  WHERE measurement = 'meteo' AND station IS NOT NULL AND obs_time IS NOT NULL
), steps AS (
  SELECT station, hour, lead(hour) OVER (PARTITION BY station ORDER BY hour) AS next_hour
  FROM hours
)
SELECT station, hour + INTERVAL 1 HOUR AS gap_start, next_hour - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', hour, next_hour) - 1 AS missing_hours
FROM steps WHERE next_hour > hour + INTERVAL 1 HOUR
"""

DAILY_STATION_SUMMARY = f"""
SELECT station, CAST(obs_time AS DATE) AS obs_date, count(*) AS hours,
       min(t_min) AS t_min, max(t_max) AS t_max,
       CAST(sum(CAST(precip_mm AS DECIMAL(38,6))) AS DOUBLE) AS precip_mm
FROM ({HOURLY_UPSERT})
GROUP BY station, CAST(obs_time AS DATE)
"""

_POINTS = "['N','NNE','NE','ENE','E','ESE','SE','SSE','S','SSW','SW','WSW','W','WNW','NW','NNW']"

WIND_ROSE = f"""
SELECT station, sector, count(*) AS n_hours,
       count(*) / sum(count(*)) OVER (PARTITION BY station) AS share,
       avg(wind_speed) AS mean_speed, max(wind_speed) AS max_speed
FROM (SELECT station, wind_speed,
             CASE WHEN wind_dir = 0 THEN 'calm'
                  ELSE {_POINTS}[CAST(floor((wind_dir + 11.25) / 22.5) AS INT) % 16 + 1] END AS sector
      FROM ({HOURLY_UPSERT}) WHERE wind_speed IS NOT NULL AND wind_dir BETWEEN 0 AND 360)
GROUP BY station, sector
"""

MONTHLY_ANOMALIES = f"""
SELECT *, CASE WHEN n_years = 1 THEN 0.0 ELSE mean_temp - normal_temp END AS anomaly
FROM (SELECT *, count(*) OVER w AS n_years, avg(mean_temp) OVER w AS normal_temp
      FROM (SELECT station, year(obs_time AT TIME ZONE 'UTC') AS year, month(obs_time AT TIME ZONE 'UTC') AS month,
                   count(*) AS n_hours, avg((t_min + t_max) / 2) AS mean_temp
            FROM ({HOURLY_UPSERT}) WHERE t_min IS NOT NULL AND t_max IS NOT NULL
            GROUP BY ALL)
      WINDOW w AS (PARTITION BY station, month))
"""
