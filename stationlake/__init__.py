"""Spark-native analytics for hourly weather-station time series.

The library turns raw station archives and message-bus records into a stored,
date-partitioned observation table and answers dashboard questions over it
(who reported, where they are, how many rows arrived, average conditions and
temperature curves), in batch or as live sliding windows.
"""

from stationlake.schema import FIELDS, READINGS, RANGE_READINGS

__all__ = ["FIELDS", "READINGS", "RANGE_READINGS"]
