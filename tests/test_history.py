"""The hourly table built by upserts, batch after batch, equals one merge of all
rows; rerunning a batch changes nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from stationlake.plans import history
from stationlake.sources.tables import table_path


def _sorted_rows(df):
    return sorted(df.select(*history.MERGED_COLUMNS).collect(), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_upserts_in_batches_equal_one_merge(spark, data_root, scratch_dir, folder):
    data_dir = f"{data_root}/{folder}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    obs = spark.read.parquet(table_path(data_dir, "observations"))
    # Two batches by a hash of the whole row, so versions of one station-hour land in both.
    half = F.pmod(F.xxhash64(*obs.columns), F.lit(2))
    first, second = obs.where(half == 0), obs.where(half == 1)
    target = f"{scratch_dir}/hourly"
    history.hourly_upsert(spark, first, target, batch_id="first")
    history.hourly_upsert(spark, second, target, batch_id="second")
    once = _sorted_rows(history.read_hourly(spark, target))
    history.hourly_upsert(spark, second, target, batch_id="second")
    assert _sorted_rows(history.read_hourly(spark, target)) == once
    history.hourly_upsert(spark, first, target, batch_id="first")
    assert _sorted_rows(history.read_hourly(spark, target)) == once
    assert once == _sorted_rows(history.hourly_merge(obs))
