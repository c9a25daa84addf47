"""Reference SQL for :mod:`stationlake.streaming.alarms` (DuckDB over ``observations``): all silences once every row has arrived."""

SILENT_STATION_ALARMS = """
WITH rows AS (SELECT DISTINCT station, ingest_time FROM observations WHERE measurement = 'meteo' AND station IS NOT NULL),
s AS (SELECT station, ingest_time AS last_seen, lead(ingest_time) OVER (PARTITION BY station ORDER BY ingest_time) AS returned_at FROM rows)
SELECT station, last_seen, last_seen + INTERVAL 5 MINUTE AS alarm_time, returned_at
FROM s WHERE coalesce(returned_at, (SELECT max(ingest_time) FROM rows)) > last_seen + INTERVAL 5 MINUTE
"""
