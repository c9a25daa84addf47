"""Reference SQL for the point-store plans, written for DuckDB over the same tables.

Each constant states what the plan of the same name in
:mod:`stationlake.plans.point_store` returns with the default report parameters of
:mod:`stationlake.jobs`; tests run both and compare.
"""

_READINGS = ("lat", "lon", "t_min", "t_max", "precip_mm", "precip_dur_min", "wind_speed",
             "wind_dir", "humidity_min", "humidity_max", "pressure_hpa", "visibility_m")
_RANGE = _READINGS[2:]
_IN = ", ".join(f"'{f}'" for f in _READINGS)
_IN_RANGE = ", ".join(f"'{f}'" for f in _RANGE)


def _mean(c: str) -> str:
    return f"CAST(sum(CAST({c} AS DECIMAL(38,6))) AS DOUBLE) / count({c})"


# Points of measurement 'meteo' with a station, stored in the default range.
POINTS_INPUT = """
SELECT * FROM points
WHERE measurement = 'meteo' AND station IS NOT NULL
  AND time >= TIMESTAMPTZ '2025-09-08 00:00:00+00'
  AND time <  TIMESTAMPTZ '2025-09-22 00:00:00+00'
"""

_HOUR_TEXT = "coalesce(strftime(obs_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'), 'None')"

OBSERVATIONS_TO_POINTS = f"""
SELECT measurement, station, ingest_time AS time, seq, 'obs_time' AS field,
       CAST(NULL AS DOUBLE) AS value, {_HOUR_TEXT} AS value_str
FROM observations
""" + "".join(f"""
UNION ALL
SELECT measurement, station, ingest_time, seq, '{c}', {c}, CAST(NULL AS VARCHAR)
FROM observations WHERE isfinite({c})
""" for c in _READINGS)

_WIDE_COLS = ",\n  ".join(f"max(value) FILTER (WHERE field = '{c}') AS {c}" for c in _READINGS)

POINTS_TO_WIDE = f"""
SELECT measurement, station, time, seq,
  CAST(try_strptime(max(value_str) FILTER (WHERE field = 'obs_time') || ' +0000',
                    '%Y-%m-%d %H:%M:%S %z') AS TIMESTAMPTZ) AS obs_time,
  {_WIDE_COLS}
FROM points GROUP BY measurement, station, time, seq
"""

_LATEST_COLS = ",\n  ".join(
    f"arg_max_null(value, (time, seq)) FILTER (WHERE field = '{c}') AS {c}" for c in _READINGS)

STATION_LATEST_FIELDS = f"""
SELECT station,
  {_LATEST_COLS}
FROM ({POINTS_INPUT}) WHERE field IN ({_IN}) GROUP BY station
"""

STATION_LOCATIONS_POINTS = f"""
SELECT station,
  arg_max_null(value, (time, seq)) FILTER (WHERE field = 'lat') AS lat,
  arg_max_null(value, (time, seq)) FILTER (WHERE field = 'lon') AS lon
FROM ({POINTS_INPUT}) WHERE field IN ('lat', 'lon') GROUP BY station
"""

STATION_FIELD_MEANS = f"""
SELECT station, field, {_mean('value')} AS mean
FROM ({POINTS_INPUT}) WHERE field IN ({_IN}) GROUP BY station, field
"""

_MATRIX_COLS = ",\n  ".join(f"max(mean) FILTER (WHERE field = '{c}') AS {c}" for c in _READINGS)

STATION_FIELD_MATRIX = f"""
SELECT station,
  {_MATRIX_COLS}
FROM ({STATION_FIELD_MEANS}) GROUP BY station
"""

SERIES_COUNTS = f"""
SELECT station, field, count(*) AS n FROM ({POINTS_INPUT}) GROUP BY station, field
"""

MAX_ROWS_POINTS = f"""
SELECT max(n) AS max_rows, CASE WHEN max(n) < 80 THEN 'green' ELSE 'red' END AS band
FROM ({SERIES_COUNTS}) HAVING count(*) > 0
"""

STATION_RECAP_POINTS = f"""
SELECT field, {_mean('value')} AS mean, min(value) AS min, max(value) AS max
FROM ({POINTS_INPUT}) WHERE station = 'VALDEROC AERO' AND field IN ({_IN_RANGE})
GROUP BY field
"""

TEMPERATURE_SERIES_POINTS = f"""
SELECT station, field, time, seq, value
FROM ({POINTS_INPUT}) WHERE station = 'VALDEROC AERO' AND field IN ('t_min', 't_max')
ORDER BY field, time, seq
"""

SERIES_RENAME = f"""
SELECT station, field,
  regexp_replace(field, '^t_(.*)$', 'T_\\1 (°C)') AS label, time, seq, value
FROM ({POINTS_INPUT}) WHERE station = 'VALDEROC AERO' AND field IN ('t_min', 't_max')
ORDER BY field, time, seq
"""


def _map(field: str) -> str:
    pos = f"CASE WHEN {field} IS NOT NULL THEN least(greatest(({field} + 20) / 60, 0.0), 1.0) END"
    label = f"coalesce(CAST(CAST(round(CAST(CAST({field} AS VARCHAR) AS DECIMAL(38,18)), 1) AS DECIMAL(38,1)) AS VARCHAR) || ' °C', '-')"
    return f"""
SELECT station, lat, lon, {field}, {pos} AS {field}_pos, {label} AS {field}_label
FROM (
  SELECT station,
    {_mean("CASE WHEN field = 'lat' THEN value END")} AS lat,
    {_mean("CASE WHEN field = 'lon' THEN value END")} AS lon,
    {_mean(f"CASE WHEN field = '{field}' THEN value END")} AS {field}
  FROM ({POINTS_INPUT}) WHERE field IN ('lat', 'lon', '{field}') GROUP BY station
)
"""


MEAN_TMIN_MAP_POINTS = _map("t_min")
MEAN_TMAX_MAP_POINTS = _map("t_max")

STATION_LIST_POINTS = f"SELECT DISTINCT station FROM ({POINTS_INPUT})"
