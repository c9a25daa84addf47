"""Stations compared over years: missing temperatures, a heat map, sensor shifts, stand-ins.

``merged`` stands for the rows of :func:`stationlake.plans.history.hourly_merge`, ``anomalies`` for those
of :func:`stationlake.plans.history.monthly_anomalies`. An hour's temperature is the mean of t_min and t_max.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.values import exact_mean, utc_date
from stationlake.plans.station_hours import EARTH_KM

#: Temperatures outside this range are faults, which nothing is learned from.
PLAUSIBLE = (-90.0, 60.0)
#: What is expected where a table holds no other temperature at all.
UNKNOWN_TEMPERATURE = 10.0
#: Gaps between t_min and t_max that a station needs before its own mean gap is used.
OWN_GAPS = 10
#: A heat map's edges in tenths of a degree: south, north, west, east.
GRID = (426, 440, 3, 22)
#: Stations whose temperatures are multiplied with each other at a time, and hours of them.
BLOCK_STATIONS, BLOCK_HOURS = 256, 4096


def fill_missing_temperatures(merged: DataFrame) -> DataFrame:
    """An estimate of t_min and t_max for every station-hour: station, obs_time, field, value, estimate, filled.

    The best guide is the hour's other temperature, plus the mean gap between the two at that station. Without it,
    the estimate is the station's mean plus what other stations have above their means in that calendar month
    and hour of the day. All means leave out the value that is estimated; they come from exact sums, so taking it
    out leaves no trace. Stations that never report a field borrow the mean gap or the mean of all others.
    """
    hour = [F.month(utc_date("obs_time")).alias("month"), F.floor(F.pmod(F.unix_seconds("obs_time"), F.lit(86400)) / 3600).alias("hour")]
    clean = {f: F.when(F.col(f).between(*PLAUSIBLE), F.col(f)).cast("decimal(12,6)") for f in ("t_min", "t_max")}
    rows = merged.select("station", "obs_time", "t_min", "t_max", *hour, *(c.alias(f"clean_{f}") for f, c in clean.items()))
    rows = rows.withColumn("gap", F.col("clean_t_max") - F.col("clean_t_min"))
    measures = ("clean_t_min", "clean_t_max", "gap")

    # Sums per station, month and hour of the day; everything else adds them up.
    cells = rows.groupBy("station", "month", "hour").agg(*(a for m in measures for a in (F.sum(m).alias(f"sum_{m}"), F.count(m).alias(f"n_{m}"))))

    def totals(frame: DataFrame, keys: list[str], name: str, columns: list[str]) -> DataFrame:
        return frame.groupBy(*keys).agg(*(F.sum(c).alias(f"{name}_{c}") for c in columns))

    sums = [f"{kind}_{m}" for m in measures for kind in ("sum", "n")]
    stations = totals(cells, ["station"], "station", sums)
    whole = totals(stations.toDF("station", *sums), [], "all", sums)
    cells = cells.join(stations, "station")
    for m in measures[:2]:
        above = F.col(f"sum_{m}") - F.col(f"n_{m}") * F.col(f"station_sum_{m}") / F.col(f"station_n_{m}")
        cells = cells.withColumn(f"above_{m}", F.when(F.col(f"n_{m}") > 0, above.cast("double")).otherwise(0.0))
    seasonal = [f"{kind}_{m}" for m in measures[:2] for kind in ("above", "n")]
    cells = cells.join(totals(cells, ["month", "hour"], "cell", seasonal), ["month", "hour"]).drop(*(f"sum_{m}" for m in measures))
    known = rows.join(cells, ["station", "month", "hour"]).join(F.broadcast(whole))  # ``whole`` is a single row

    def mean_without(scope: str, measure: str, least: int = 1) -> Column:
        own = F.col(measure)
        n = F.col(f"{scope}_n_{measure}") - own.isNotNull().cast("int")
        rest = F.col(f"{scope}_sum_{measure}") - F.coalesce(own, F.lit(0))
        return F.when(n >= least, rest.cast("double") / n)

    def estimate(field: str, other: str, sign: int) -> Column:
        own, beside = f"clean_{field}", f"clean_{other}"
        gap = sign * F.coalesce(mean_without("station", "gap", OWN_GAPS), mean_without("all", "gap"), F.lit(0.0))
        others = F.col(f"cell_n_{own}") - F.col(f"n_{own}")
        season = F.when(others > 0, (F.col(f"cell_above_{own}") - F.col(f"above_{own}")) / (others + 1)).otherwise(0.0)
        mean = [F.coalesce(mean_without(scope, own), mean_without(scope, beside) + gap) for scope in ("station", "all")]
        value = F.coalesce(F.col(beside).cast("double") + gap, F.coalesce(*mean) + season, F.lit(UNKNOWN_TEMPERATURE))
        some = F.col("all_n_clean_t_min") + F.col("all_n_clean_t_max") > 0
        return F.struct(F.lit(field).alias("field"), F.col(field).alias("value"), F.when(some, value).alias("estimate"))

    both = F.array(estimate("t_min", "t_max", -1), estimate("t_max", "t_min", 1))
    return known.select("station", "obs_time", F.inline(both)).withColumn("filled", F.coalesce("value", "estimate"))


def temperature_grid(merged: DataFrame, anomalies: DataFrame, grid: tuple[int, int, int, int] = GRID) -> DataFrame:
    """Monthly temperatures at every tenth of a degree, from all stations by nearness.

    A station lies at its mean position; its weight at a point is 1 / (1 + square of the distance in km). Returns
    lat, lon, year, month, temperature and n_stations. Stations without a position don't count.
    """
    south, north, west, east = grid
    places = (merged.groupBy("station").agg(exact_mean("lat").alias("_lat"), exact_mean("lon").alias("_lon"))
              .where("_lat is not null and _lon is not null"))
    lat, lon = F.col("lat") / 10, F.col("lon") / 10
    half = (F.sin(F.radians(lat - F.col("_lat")) / 2) ** 2
            + F.cos(F.radians(lat)) * F.cos(F.radians("_lat")) * F.sin(F.radians(lon - F.col("_lon")) / 2) ** 2)
    km = 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))
    weights = (places.withColumn("lat", F.explode(F.sequence(F.lit(south), F.lit(north))))
               .withColumn("lon", F.explode(F.sequence(F.lit(west), F.lit(east))))
               .select("station", "lat", "lon", (1 / (1 + km * km)).alias("weight")))
    found = (anomalies.select("station", "year", "month", "mean_temp").join(weights, "station").groupBy("lat", "lon", "year", "month")
             .agg((F.sum(F.col("weight") * F.col("mean_temp")) / F.sum("weight")).alias("mean"), F.min("mean_temp").alias("least"),
                  F.max("mean_temp").alias("most"), F.count("*").alias("n_stations")))
    degrees = [(F.col(c) / 10).cast("decimal(4,1)").alias(c) for c in ("lat", "lon")]
    return found.select(*degrees, "year", "month", F.greatest("least", F.least("most", "mean")).alias("temperature"), "n_stations")


def stretches(values: np.ndarray, least_score: float = 10.0) -> list[tuple[int, int]]:
    """Borders of the stretches between lasting jumps in a series, found by splitting it in two again and again.

    A split scores the sum of squares that the means of both parts explain, in units of the stretch's variance.
    """
    found, waiting = [], [(0, len(values))]
    while waiting:
        start, stop = waiting.pop()
        part, n = values[start:stop], stop - start
        spread = part.std(ddof=1) if n > 1 else 0.0
        if spread >= 0.001:
            sums = np.cumsum((part - part.mean()) / spread)
            k = np.arange(1, n)
            scores = sums[:-1] ** 2 / k + (sums[-1] - sums[:-1]) ** 2 / (n - k)
            if scores.max() > least_score:
                split = start + 1 + int(np.argmax(scores >= scores.max() - 1e-6))
                waiting += [(split, stop), (start, split)]
                continue
        found.append((start, stop))
    return found


def sensor_shifts(anomalies: DataFrame) -> DataFrame:
    """Stretches of months between lasting jumps of a station's temperature against all other stations.

    Returns station, first_month, last_month, n_months and mean_difference, the station's mean anomaly above the
    others'. Months in which no other station reports are skipped. A task holds one station's months at a time.
    """
    all_stations = anomalies.groupBy("year", "month").agg(F.sum("anomaly").alias("_sum"), F.count("*").alias("_n")).where("_n > 1")
    others = (F.col("_sum") - F.col("anomaly")) / (F.col("_n") - 1)
    series = anomalies.join(all_stations, ["year", "month"]).select(
        "station", F.make_date("year", "month", F.lit(1)).alias("first_month"), (F.col("anomaly") - others).alias("difference"))

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("first_month", ignore_index=True)
        months, values = rows["first_month"], rows["difference"].to_numpy()
        return pd.DataFrame([(rows["station"][0], months[i], months[j - 1], j - i, values[i:j].mean()) for i, j in stretches(values)],
                            columns=["station", "first_month", "last_month", "n_months", "mean_difference"])

    return series.groupBy("station").applyInPandas(
        split, "station string, first_month date, last_month date, n_months long, mean_difference double")


_SUMS = ("n", "a", "b", "aa", "bb", "ab")


def station_correlations(merged: DataFrame, block_stations: int = BLOCK_STATIONS) -> DataFrame:
    """How the temperatures of every two stations go together over the hours that both have.

    Returns station_a, station_b (in the order of their names), n_hours (at least 2), correlation and mean_difference, a's
    temperature minus b's. The correlation is null if one of them hardly changes (by less than a millionth of a degree).

    Stations are dealt into blocks. A task multiplies the hours-by-stations matrices of two blocks for a quarter of
    a year, which gives the sums of all their pairs at once; only these are shuffled and added up.
    """
    hours = merged.select("station", "obs_time", ((F.col("t_min") + F.col("t_max")) / 2).alias("temperature")).where("temperature is not null")
    means = hours.groupBy("station").agg(exact_mean("temperature").alias("mean"))
    blocks = max(1, -(-means.count() // block_stations))
    block = F.pmod(F.xxhash64("station"), F.lit(blocks)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = (hours.join(means, "station").withColumns({"block": block, "other": other})
             .select("station", "obs_time", "mean", (F.col("temperature") - F.col("mean")).alias("above"), "block",
                     F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"),
                     F.date_trunc("quarter", "obs_time").alias("quarter")))
    schema = "station_a string, station_b string, means_apart double, " + ", ".join(f"{s} double" for s in _SUMS)
    pairs = dealt.groupBy("left", "right", "quarter").applyInPandas(_pair_sums, schema)
    sums = pairs.groupBy("station_a", "station_b").agg(F.max("means_apart").alias("means_apart"), *(F.sum(s).alias(s) for s in _SUMS)).where("n >= 2")
    n, a, b, aa, bb, ab = map(F.col, _SUMS)
    spread_a, spread_b = aa - a * a / n, bb - b * b / n
    # Values within 1e-6 of each other have at most this sum of squares around their mean.
    still = F.least(spread_a, spread_b) <= n * 2.5e-13
    correlation = F.when(~still, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), (ab - a * b / n) / F.sqrt(spread_a * spread_b))))
    return sums.select("station_a", "station_b", n.cast("long").alias("n_hours"), correlation.alias("correlation"),
                       (F.col("means_apart") + (a - b) / n).alias("mean_difference"))


def _pair_sums(rows: pd.DataFrame) -> pd.DataFrame:
    """Sums over shared hours for each pair of stations from the two blocks of ``rows``."""
    stations = rows.groupby("station", sort=True).agg(mean=("mean", "first"), block=("block", "first"))
    names, means, blocks = stations.index.to_numpy(), stations["mean"].to_numpy(), stations["block"].to_numpy()
    left, right = np.flatnonzero(blocks == rows["left"].iloc[0]), np.flatnonzero(blocks == rows["right"].iloc[0])
    sums = np.zeros((len(_SUMS), len(left), len(right)))
    for above, there in _matrices(rows, names):
        a, b, in_a, in_b = above[:, left], above[:, right], there[:, left], there[:, right]
        sums += [in_a.T @ in_b, a.T @ in_b, in_a.T @ b, (a * a).T @ in_b, in_a.T @ (b * b), a.T @ b]
    met = sums[0] > 0
    if rows["left"].iloc[0] == rows["right"].iloc[0]:
        met &= left[:, None] < right
    i, j = np.nonzero(met)
    n, a, b, aa, bb, ab = sums[:, i, j]
    first, second = left[i], right[j]
    turned = first > second  # names are sorted, so their places are in order too
    return pd.DataFrame({
        "station_a": names[np.minimum(first, second)], "station_b": names[np.maximum(first, second)],
        "means_apart": means[np.minimum(first, second)] - means[np.maximum(first, second)], "n": n,
        "a": np.where(turned, b, a), "b": np.where(turned, a, b), "aa": np.where(turned, bb, aa), "bb": np.where(turned, aa, bb), "ab": ab})


def _matrices(rows: pd.DataFrame, names: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hours-by-stations matrices: temperatures above the station's mean (0 where missing), and 1 where there is one."""
    hour, station = pd.factorize(rows["obs_time"], sort=True)[0], np.searchsorted(names, rows["station"].to_numpy())
    order, above = np.argsort(hour, kind="stable"), rows["above"].to_numpy()
    hour, station, above = hour[order], station[order], above[order]
    for start in range(0, hour[-1] + 1, BLOCK_HOURS):
        part = slice(*np.searchsorted(hour, [start, start + BLOCK_HOURS]))
        size = (min(BLOCK_HOURS, hour[-1] + 1 - start), len(names))
        matrix, there = np.zeros(size), np.zeros(size)
        matrix[hour[part] - start, station[part]] = above[part]
        there[hour[part] - start, station[part]] = 1
        yield matrix, there
