"""Reference SQL for the live panels (DuckDB over ``observations``).

Each constant states the final result of the streaming panel of the same name over
the whole table: every row is expanded into the 60 five-minute windows, starting at
multiples of five seconds, that contain its arrival time.
"""

_RANGE = ("t_min", "t_max", "precip_mm", "precip_dur_min", "wind_speed", "wind_dir",
          "humidity_min", "humidity_max", "pressure_hpa", "visibility_m")
_READINGS = ("lat", "lon", *_RANGE)


def _mean(c: str) -> str:
    return f"CAST(sum(CAST({c} AS DECIMAL(38,6))) AS DOUBLE) / count({c})"


_CLEAN = ", ".join(f"CASE WHEN isfinite({c}) THEN {c} END AS {c}" for c in _READINGS)

# Every usable row once per window holding its arrival time.
WINDOWED_ROWS = f"""
SELECT make_timestamp((epoch_us(ingest_time) // 5000000) * 5000000 - k * 5000000) AS window_start,
       make_timestamp((epoch_us(ingest_time) // 5000000) * 5000000 - k * 5000000 + 300000000)
         AS window_end,
       station, ingest_time, seq, {", ".join(_READINGS)}
FROM (SELECT station, ingest_time, seq, {_CLEAN} FROM observations
      WHERE measurement = 'meteo' AND station IS NOT NULL), range(60) AS w(k)
"""

LIVE_STATION_COUNTS = f"""
SELECT window_start, window_end, station, count(*) AS n_rows
FROM ({WINDOWED_ROWS}) GROUP BY window_start, window_end, station
"""

LIVE_MAX_ROWS = f"""
SELECT window_start, window_end, max(n_rows) AS max_rows,
       CASE WHEN max(n_rows) < 80 THEN 'green' ELSE 'red' END AS band
FROM ({LIVE_STATION_COUNTS}) GROUP BY window_start, window_end
"""

LIVE_STATION_LIST = f"""
SELECT DISTINCT window_start, window_end, station FROM ({WINDOWED_ROWS})
"""


def _map(field: str) -> str:
    return f"""
SELECT * FROM (
  SELECT window_start, window_end, station, {_mean("lat")} AS lat, {_mean("lon")} AS lon,
         {_mean(field)} AS {field}
  FROM ({WINDOWED_ROWS}) GROUP BY window_start, window_end, station
) WHERE lat IS NOT NULL OR lon IS NOT NULL OR {field} IS NOT NULL
"""


LIVE_MEAN_TMIN_MAP = _map("t_min")
LIVE_MEAN_TMAX_MAP = _map("t_max")

LIVE_STATION_RECAP = "\nUNION ALL\n".join(
    f"SELECT window_start, window_end, '{c}' AS field, {_mean(c)} AS mean, min({c}) AS min, "
    f"max({c}) AS max FROM ({WINDOWED_ROWS}) WHERE station = 'VALDEROC AERO' "
    f"GROUP BY window_start, window_end HAVING count({c}) > 0"
    for c in _RANGE)

LIVE_LOCATIONS = f"""
SELECT * FROM (
  SELECT window_start, window_end, station,
         arg_max(lat, (ingest_time, seq)) FILTER (WHERE lat IS NOT NULL) AS lat,
         arg_max(lon, (ingest_time, seq)) FILTER (WHERE lon IS NOT NULL) AS lon
  FROM ({WINDOWED_ROWS}) GROUP BY window_start, window_end, station
) WHERE lat IS NOT NULL OR lon IS NOT NULL
"""

LIVE_TEMPERATURE_SERIES = """
SELECT station, field, ingest_time AS time, seq, value FROM (
  SELECT station, 't_min' AS field, ingest_time, seq, t_min AS value FROM observations
  WHERE measurement = 'meteo' AND station = 'VALDEROC AERO'
  UNION ALL
  SELECT station, 't_max', ingest_time, seq, t_max FROM observations
  WHERE measurement = 'meteo' AND station = 'VALDEROC AERO'
) WHERE isfinite(value)
"""
