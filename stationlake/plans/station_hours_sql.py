"""Reference SQL for the checks of single station-hours (DuckDB over ``observations``).

Each constant states what the plan of the same name in :mod:`stationlake.plans.station_hours`
returns, in the plainest way: all pairs of stations, and whole histories in one window.
"""

from stationlake.plans.history_sql import HOURLY_UPSERT
from stationlake.sources.archive_sql import ARCHIVE_SCAN

_READINGS = ("t_min", "t_max", "precip_mm", "precip_dur_min", "wind_speed", "wind_dir", "humidity_min", "humidity_max",
             "pressure_hpa", "visibility_m")

_VALUES = " UNION ALL ".join(f"SELECT station, obs_time, lat, lon, '{f}' AS field, {f} AS value FROM m WHERE {f} IS NOT NULL" for f in ("t_min", "t_max"))

NEIGHBOUR_CHECK = f"""
WITH m AS ({HOURLY_UPSERT}),
v AS (SELECT * FROM ({_VALUES}) WHERE lat IS NOT NULL AND lon IS NOT NULL)
SELECT a.station, a.obs_time, a.field, a.value, count(*) AS n_neighbours, median(b.value) AS neighbour_median,
       round(a.value - median(b.value), 2) AS deviation
FROM v a JOIN v b ON a.obs_time = b.obs_time AND a.field = b.field AND a.station <> b.station
 AND 2 * 6371 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
     + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) <= 20
GROUP BY a.station, a.obs_time, a.field, a.value
"""

LOCATED_READINGS = f"""
SELECT station, obs_time, last_value(lat IGNORE NULLS) OVER w AS lat, last_value(lon IGNORE NULLS) OVER w AS lon, {", ".join(_READINGS)}
FROM ({HOURLY_UPSERT}) WINDOW w AS (PARTITION BY station ORDER BY obs_time ROWS UNBOUNDED PRECEDING)
"""

_RESTLESS = " UNION ALL ".join(f"SELECT station, obs_time, '{f}' AS field, {f} AS value FROM m WHERE {f} IS NOT NULL"
                               for f in ("t_min", "t_max", "humidity_min", "humidity_max", "pressure_hpa"))

STUCK_SENSORS = f"""
WITH m AS ({HOURLY_UPSERT}), v AS ({_RESTLESS}),
s AS (SELECT *, CASE WHEN value = lag(value) OVER w THEN 0 ELSE 1 END AS new FROM v WINDOW w AS (PARTITION BY station, field ORDER BY obs_time)),
r AS (SELECT *, sum(new) OVER (PARTITION BY station, field ORDER BY obs_time) AS run FROM s)
SELECT station, field, CASE WHEN min(value) = 0 THEN 0.0 ELSE min(value) END AS value, count(*) AS n_values, min(obs_time) AS first_time, max(obs_time) AS last_time
FROM r GROUP BY station, field, run HAVING count(*) >= 2
"""

STORED_VALUE_CHECK = f"""
WITH a AS ({ARCHIVE_SCAN}), m AS ({HOURLY_UPSERT}),
c AS ({" UNION ALL ".join(f"SELECT a.station, '{f}' AS field, a.{f} AS a, m.{f} AS b FROM a JOIN m USING (station, obs_time)" for f in ("lat", "lon", *_READINGS))})
SELECT station, field, count(*) AS n_compared, count(*) FILTER (WHERE a IS NOT DISTINCT FROM b) AS n_equal,
       count(*) FILTER (WHERE a IS NOT NULL AND b IS NULL) AS n_lost, count(*) FILTER (WHERE a IS NULL AND b IS NOT NULL) AS n_added,
       count(*) FILTER (WHERE a <> b) AS n_changed
FROM c GROUP BY station, field
"""
