"""Reference SQL for message decoding and quarantine (DuckDB over ``meteo_messages``).

Each constant states what the function of the same name in
:mod:`stationlake.sources.messages` returns; tests run both and compare.
"""

# Stored column and wire key of the 12 numeric readings.
_READING_KEYS = (("lat", "LAT"), ("lon", "LON"), ("t_min", "TN"), ("t_max", "TX"),
                 ("precip_mm", "RR1"), ("precip_dur_min", "DRR1"), ("wind_speed", "FF"),
                 ("wind_dir", "DD"), ("humidity_min", "UN"), ("humidity_max", "UX"),
                 ("pressure_hpa", "PSTAT"), ("visibility_m", "VV"))
_NUMBER_KINDS = "('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')"


def _kind(key: str) -> str:
    return f"json_type(obj, '$.\"{key}\"')"


def _num(col: str, key: str) -> str:
    return (f"CASE WHEN {_kind(key)} IN {_NUMBER_KINDS} AND "
            f"isfinite(CAST(json_extract(obj, '$.\"{key}\"') AS DOUBLE)) "
            f"THEN CAST(json_extract(obj, '$.\"{key}\"') AS DOUBLE) END")


def _missing(kind: str) -> str:
    return f"({kind} IS NULL OR {kind} = 'NULL')"


_TIME_TEXT = ("CASE WHEN " + _kind("AAAAMMJJHH") + " = 'VARCHAR' "
              "THEN json_extract_string(obj, '$.\"AAAAMMJJHH\"') END")
_OBS_TIME = (f"CASE WHEN regexp_full_match({_TIME_TEXT}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} "
             f"[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
             f"THEN CAST(try_strptime({_TIME_TEXT} || ' +0000', '%Y-%m-%d %H:%M:%S %z') "
             f"AS TIMESTAMPTZ) "
             f"WHEN regexp_full_match({_TIME_TEXT}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
             f"THEN CAST(try_strptime({_TIME_TEXT} || ' +0000', '%Y-%m-%d %z') AS TIMESTAMPTZ) "
             f"END")
_STATION = ("CASE WHEN " + _kind("NOM_USUEL") + " = 'VARCHAR' "
            "THEN json_extract_string(obj, '$.\"NOM_USUEL\"') END")

_BAD = " OR ".join(
    [f"(NOT {_missing(_kind('AAAAMMJJHH'))} AND obs_time IS NULL)",
     f"(NOT {_missing(_kind('NOM_USUEL'))} AND {_kind('NOM_USUEL')} <> 'VARCHAR')"]
    + [f"(NOT {_missing(_kind(k))} AND {_kind(k)} NOT IN {_NUMBER_KINDS})"
       for _, k in _READING_KEYS])

DECODED = f"""
SELECT *, CASE WHEN payload IS NULL OR length(payload) = 0 THEN 'empty'
               WHEN NOT is_obj THEN 'not_object'
               WHEN {_BAD} THEN 'bad_value' ELSE 'ok' END AS status
FROM (
  SELECT *, {_STATION} AS station, {_OBS_TIME} AS obs_time,
         {", ".join(f"{_num(c, k)} AS {c}" for c, k in _READING_KEYS)}
  FROM (
    SELECT *, CASE WHEN is_obj THEN payload END AS obj
    FROM (
      SELECT partition, "offset", payload,
             coalesce(json_valid(payload) AND regexp_matches(payload, '^\\s*[{{]'), false)
               AS is_obj
      FROM (SELECT partition, "offset", decode(value) AS payload FROM meteo_messages)
    )
  )
)
"""

MESSAGE_DECODE = f"""
SELECT partition, "offset", payload, status, station, obs_time,
       {", ".join(c for c, _ in _READING_KEYS)}
FROM ({DECODED})
"""

_REASONED = f"""
SELECT *, CASE WHEN status = 'empty' THEN 'empty' WHEN status = 'not_object' THEN 'not_object'
               WHEN station IS NULL THEN 'no_station' WHEN obs_time IS NULL THEN 'bad_time'
          END AS reason
FROM ({DECODED})
"""

MESSAGE_REJECTS = f"""
SELECT partition, "offset", payload, reason FROM ({_REASONED}) WHERE reason IS NOT NULL
"""

MESSAGE_REJECT_SUMMARY = f"""
SELECT partition, reason, count(*) AS n, min("offset") AS first_offset,
       max("offset") AS last_offset
FROM ({_REASONED}) WHERE reason IS NOT NULL GROUP BY partition, reason
"""

# Stored rows of the ingest stream; ``ingest_time`` is the write time, so it is left out
# of the comparison.
STREAM_INGEST_ROWS = f"""
SELECT partition, "offset", 'meteo' AS measurement, station, obs_time, "offset" AS seq,
       {", ".join(c for c, _ in _READING_KEYS)}
FROM ({_REASONED}) WHERE reason IS NULL
"""
