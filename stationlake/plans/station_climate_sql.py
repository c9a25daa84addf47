"""Reference SQL for the comparisons of stations over years (DuckDB over ``observations``).

Each constant states what the plan of the same name in :mod:`stationlake.plans.station_climate` returns.
"""

from stationlake.plans.history_sql import HOURLY_UPSERT, MONTHLY_ANOMALIES

TEMPERATURE_GRID = f"""
WITH p AS (SELECT station, avg(lat) AS slat, avg(lon) AS slon FROM ({HOURLY_UPSERT}) GROUP BY station HAVING count(lat) > 0 AND count(lon) > 0),
g AS (SELECT a.i / 10.0 AS lat, b.i / 10.0 AS lon FROM range(426, 441) a(i), range(3, 23) b(i)),
d AS (SELECT lat, lon, year, month, mean_temp,
             2 * 6371 * asin(sqrt(least(1, sin(radians(lat - slat) / 2) ** 2 + cos(radians(lat)) * cos(radians(slat)) * sin(radians(lon - slon) / 2) ** 2))) AS km
      FROM ({MONTHLY_ANOMALIES}) JOIN p USING (station), g)
SELECT CAST(lat AS DECIMAL(4,1)) AS lat, CAST(lon AS DECIMAL(4,1)) AS lon, year, month,
       sum(mean_temp / (1 + km * km)) / sum(1 / (1 + km * km)) AS temperature, count(*) AS n_stations
FROM d GROUP BY ALL
"""

STATION_CORRELATIONS = f"""
WITH h AS (SELECT station, obs_time, (t_min + t_max) / 2 AS t FROM ({HOURLY_UPSERT}) WHERE t_min IS NOT NULL AND t_max IS NOT NULL)
SELECT a.station AS station_a, b.station AS station_b, count(*) AS n_hours,
       CASE WHEN least(max(a.t) - min(a.t), max(b.t) - min(b.t)) > 1e-6 THEN corr(a.t, b.t) END AS correlation, avg(a.t - b.t) AS mean_difference
FROM h a JOIN h b ON a.obs_time = b.obs_time AND a.station < b.station
GROUP BY a.station, b.station HAVING count(*) >= 2
"""
