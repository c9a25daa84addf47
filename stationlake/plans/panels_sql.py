"""Reference SQL for the panels, written for DuckDB over the same tables.

Each constant states, in plain SQL over the ``observations`` view, what the panel
of the same name in :mod:`stationlake.plans.panels` returns with the default
report parameters of :mod:`stationlake.jobs`. Tests run both and compare. Means
use the same exact decimal sum as the Spark plans, so both engines agree to the
last bit.
"""

_READINGS = ("lat", "lon", "t_min", "t_max", "precip_mm", "precip_dur_min", "wind_speed",
             "wind_dir", "humidity_min", "humidity_max", "pressure_hpa", "visibility_m")
_RANGE = _READINGS[2:]


def _mean(c: str) -> str:
    return f"CAST(sum(CAST({c} AS DECIMAL(38,6))) AS DOUBLE) / count({c})"


def _label(c: str) -> str:
    return (f"coalesce(CAST(CAST(round(CAST(CAST({c} AS VARCHAR) AS DECIMAL(38,18)), 1) AS DECIMAL(38,1)) AS VARCHAR) || ' °C', '-')")


def _pos(c: str) -> str:
    return f"CASE WHEN {c} IS NOT NULL THEN least(greatest(({c} + 20) / 60, 0.0), 1.0) END"


_CLEAN_COLS = ",\n  ".join(f"CASE WHEN isfinite({c}) THEN {c} END AS {c}" for c in _READINGS)

# Rows of measurement 'meteo' with a station, arriving in the default range,
# non-finite readings nulled.
PANEL_INPUT = f"""
SELECT measurement, station, obs_time, ingest_time, seq,
  {_CLEAN_COLS}
FROM observations
WHERE measurement = 'meteo' AND station IS NOT NULL
  AND ingest_time >= TIMESTAMPTZ '2025-09-08 00:00:00+00'
  AND ingest_time <  TIMESTAMPTZ '2025-09-22 00:00:00+00'
"""

CLEAN_OBSERVATIONS = f"SELECT * FROM ({PANEL_INPUT})"

STATION_LOCATIONS = f"""
SELECT station,
  arg_max(lat, (ingest_time, seq)) FILTER (WHERE lat IS NOT NULL) AS lat,
  arg_max(lon, (ingest_time, seq)) FILTER (WHERE lon IS NOT NULL) AS lon
FROM ({PANEL_INPUT}) GROUP BY station
HAVING count(lat) > 0 OR count(lon) > 0
"""

ROWS_PER_STATION = f"""
SELECT station, count(*) AS n_rows,
  CASE WHEN count(*) < 80 THEN 'green' ELSE 'red' END AS band
FROM ({PANEL_INPUT}) GROUP BY station
"""

MAX_ROWS_RECEIVED = f"""
SELECT max(n_rows) AS max_rows,
  CASE WHEN max(n_rows) < 80 THEN 'green' ELSE 'red' END AS band
FROM ({ROWS_PER_STATION}) HAVING count(*) > 0
"""


def _stats_union(keys: str, where: str, with_n: bool) -> str:
    parts = []
    for c in _RANGE:
        n = f", count({c}) AS n" if with_n else ""
        parts.append(
            f"SELECT {keys}'{c}' AS field, {_mean(c)} AS mean, min({c}) AS min, "
            f"max({c}) AS max{n} FROM ({PANEL_INPUT}) {where} "
            f"{'GROUP BY station ' if keys else ''}HAVING count({c}) > 0")
    return "\nUNION ALL\n".join(parts)


STATION_RECAP = _stats_union("", "WHERE station = 'VALDEROC AERO'", with_n=False)

STATION_RECAP_ALL = _stats_union("station, ", "", with_n=True)

FIELD_RANGES = "SELECT field, min, max, mean, n FROM (" + _stats_union("", "", True) + ")"

TEMPERATURE_SERIES_ALL = f"""
SELECT station, field, ingest_time AS time, seq, value FROM (
  SELECT station, 't_min' AS field, ingest_time, seq, t_min AS value FROM ({PANEL_INPUT})
  UNION ALL
  SELECT station, 't_max', ingest_time, seq, t_max FROM ({PANEL_INPUT})
) WHERE value IS NOT NULL
ORDER BY station, field, time, seq
"""

TEMPERATURE_SERIES = f"""
SELECT * FROM ({TEMPERATURE_SERIES_ALL}) WHERE station = 'VALDEROC AERO'
ORDER BY field, time, seq
"""


def _map(field: str) -> str:
    return f"""
SELECT station, lat, lon, {field}, {_pos(field)} AS {field}_pos, {_label(field)} AS {field}_label
FROM (
  SELECT station, {_mean('lat')} AS lat, {_mean('lon')} AS lon, {_mean(field)} AS {field}
  FROM ({PANEL_INPUT}) GROUP BY station
  HAVING count(lat) > 0 OR count(lon) > 0 OR count({field}) > 0
)
"""


MEAN_TMIN_MAP = _map("t_min")
MEAN_TMAX_MAP = _map("t_max")

STATION_LIST = f"SELECT DISTINCT station FROM ({PANEL_INPUT})"

STATION_FIRST_ROW = """
SELECT * EXCLUDE (rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY station ORDER BY ingest_time, seq) AS rk
  FROM observations
  WHERE measurement = 'meteo' AND station IS NOT NULL
    AND ingest_time >= TIMESTAMPTZ '2025-09-08 00:00:00+00'
    AND ingest_time <  TIMESTAMPTZ '2025-09-22 00:00:00+00'
) WHERE rk = 1
"""
