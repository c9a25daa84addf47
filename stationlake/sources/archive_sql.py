"""Reference SQL for the archive parsing jobs (DuckDB over ``archive_lines``).

Each constant states what the function of the same name in
:mod:`stationlake.sources.archive` returns; tests run both and compare.
"""

_KEYS = ("AAAAMMJJHH", "NOM_USUEL", "LAT", "LON", "TN", "TX", "RR1", "DRR1", "FF", "DD", "UN",
         "UX", "PSTAT", "VV")
_READING_KEYS = (("lat", "LAT"), ("lon", "LON"), ("t_min", "TN"), ("t_max", "TX"),
                 ("precip_mm", "RR1"), ("precip_dur_min", "DRR1"), ("wind_speed", "FF"),
                 ("wind_dir", "DD"), ("humidity_min", "UN"), ("humidity_max", "UX"),
                 ("pressure_hpa", "PSTAT"), ("visibility_m", "VV"))
_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_KEY_LIST = "[" + ", ".join(f"'{k}'" for k in _KEYS) + "]"


def _cell(key: str) -> str:
    return f"cells[list_position(names, '{key}')]"


def _num(key: str) -> str:
    c = _cell(key)
    return (f"CASE WHEN regexp_matches({c}, '{_NUMBER}') AND isfinite(TRY_CAST({c} AS DOUBLE)) "
            f"THEN TRY_CAST({c} AS DOUBLE) END")


HEADERS = f"""
SELECT file_name, names,
  list_filter({_KEY_LIST}, lambda k: coalesce(list_position(names, k), 0) = 0) AS missing_columns
FROM (
  SELECT file_name,
    list_transform(string_split(regexp_replace(regexp_replace(line, '\\r$', ''),
                   '^' || chr(65279), ''), ';'), lambda x: trim(x)) AS names
  FROM archive_lines WHERE line_no = 1
)
"""

_STAMP = _cell("AAAAMMJJHH")
_OBS = (f"CASE WHEN regexp_matches(trim({_STAMP}), '^[0-9]{{10}}$') "
        f"THEN CAST(try_strptime(trim({_STAMP}) || ' +0000', '%Y%m%d%H %z') AS TIMESTAMPTZ) END")

CLASSIFIED = f"""
SELECT file_name, line_no, line,
  CASE WHEN names IS NULL OR len(missing_columns) > 0 THEN 'missing_column'
       WHEN len(cells) <> len(names) THEN 'cell_count'
       WHEN {_OBS} IS NULL THEN 'bad_stamp'
       WHEN coalesce({_cell('NOM_USUEL')}, '') = '' THEN 'no_station' END AS reason,
  {_cell('NOM_USUEL')} AS station, {_OBS} AS obs_time,
  {", ".join(f"{_num(k)} AS {c}" for c, k in _READING_KEYS)}
FROM (
  SELECT l.file_name, l.line_no, l.line, h.names, h.missing_columns,
         string_split(regexp_replace(l.line, '\\r$', ''), ';') AS cells
  FROM archive_lines l LEFT JOIN ({HEADERS}) h USING (file_name)
  WHERE l.line_no > 1 AND regexp_replace(l.line, '\\r$', '') <> ''
)
"""

ARCHIVE_SCAN = f"""
SELECT file_name, line_no, station, obs_time, {", ".join(c for c, _ in _READING_KEYS)}
FROM ({CLASSIFIED}) WHERE reason IS NULL
"""

ARCHIVE_REJECTS = f"""
SELECT file_name, line_no, line, reason FROM ({CLASSIFIED}) WHERE reason IS NOT NULL
"""

ARCHIVE_FILE_CHECK = f"""
SELECT f.file_name,
  coalesce(len(h.missing_columns) = 0, false) AS header_ok,
  coalesce(h.missing_columns, {_KEY_LIST}) AS missing_columns,
  coalesce(c.data_lines, 0) AS data_lines, coalesce(c.valid_lines, 0) AS valid_lines
FROM (SELECT DISTINCT file_name FROM archive_lines) f
LEFT JOIN ({HEADERS}) h USING (file_name)
LEFT JOIN (SELECT file_name, count(*) AS data_lines,
                  count(*) FILTER (WHERE reason IS NULL) AS valid_lines
           FROM ({CLASSIFIED}) GROUP BY file_name) c USING (file_name)
"""

_HOUR_TEXT = "strftime(obs_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')"

# The message value is compared as text: keys in wire order, readings as numbers.
ARCHIVE_PUBLISH = f"""
SELECT file_name, line_no, obs_time, station,
  json_object('AAAAMMJJHH', {_HOUR_TEXT}, 'NOM_USUEL', station,
              {", ".join(f"'{k}', {c}" for c, k in _READING_KEYS)})::VARCHAR AS value
FROM ({CLASSIFIED}) WHERE reason IS NULL
"""

# Stored rows of the backfill; arrival time and sequence are left out.
ARCHIVE_BACKFILL_ROWS = f"""
SELECT 'meteo' AS measurement, station, obs_time, {", ".join(c for c, _ in _READING_KEYS)}
FROM ({CLASSIFIED}) WHERE reason IS NULL
"""
