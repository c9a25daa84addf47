"""Reference SQL for the line export (DuckDB over ``observations`` and ``points``).

Each constant states what the function of the same name in
:mod:`stationlake.sinks.line_protocol` returns over the whole table.
"""

# Stored column and database label of each reading, in line order.
_LABELS = (("lat", "LAT"), ("lon", "LON"), ("t_min", "T_min (°C)"), ("t_max", "T_max (°C)"),
           ("precip_mm", "Precipitations (mm)"), ("precip_dur_min", "Precipitations_dur (mn)"),
           ("wind_speed", "Wind_speed (m/s)"), ("wind_dir", "Wind_dir (°)"),
           ("humidity_min", "Humidity_min (%)"), ("humidity_max", "Humidity_max (%)"),
           ("pressure_hpa", "Pressure (hPa)"), ("visibility_m", "Visibility (m)"))


def _key(label: str) -> str:
    return label.replace(",", "\\,").replace("=", "\\=").replace(" ", "\\ ")


def _num(c: str) -> str:
    return f"regexp_replace(CAST({c} AS VARCHAR), '\\.0$', '')"


def _line(obs_text: str, time_ns: str) -> str:
    fields = [f"'Timestamp=\"' || ({obs_text}) || '\"'"] + [
        f"CASE WHEN isfinite({c}) THEN '{_key(label)}=' || {_num(c)} END" for c, label in _LABELS]
    return (f"regexp_replace(measurement, '([, ])', '\\\\\\1', 'g') || "
            f"coalesce(',Station=' || regexp_replace(station, '([,= ])', '\\\\\\1', 'g'), '') || ' ' || "
            f"concat_ws(',', {', '.join(fields)}) || ' ' || CAST({time_ns} AS VARCHAR)")


POINT_EXPORT = f"""
SELECT {_line("coalesce(strftime(obs_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'), 'None')",
              "epoch_us(ingest_time) * 1000 + rk")} AS line
FROM (SELECT *, row_number() OVER (
        PARTITION BY station, ingest_time
        ORDER BY seq, measurement NULLS FIRST, obs_time NULLS FIRST,
                 {", ".join(f"{c} NULLS FIRST" for c, _ in _LABELS)}) - 1 AS rk
      FROM observations)
"""

POINTS_LINE_PROTOCOL = f"""
SELECT {_line("CASE WHEN hours > 0 THEN coalesce(obs_text, 'None') END", "epoch_us(time) * 1000")} AS line
FROM (
  SELECT measurement, station, time, seq,
         max(value_str) FILTER (WHERE field = 'obs_time') AS obs_text,
         count(*) FILTER (WHERE field = 'obs_time') AS hours,
         {", ".join(f"max(value) FILTER (WHERE field = '{c}') AS {c}" for c, _ in _LABELS)}
  FROM points GROUP BY measurement, station, time, seq
)
"""
