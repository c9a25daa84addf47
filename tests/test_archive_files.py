"""Archive text files: every line is numbered in file order, also when a file is read in
many splits or gzipped; lines are bound to their file's header and published in order."""

from __future__ import annotations

import gzip
import os

import pytest

from stationlake import jobs
from stationlake.schema import SOURCE_KEYS
from stationlake.sources import archive
from stationlake.sources.archive import read_archive_files


def _lines(n: int, tag: str) -> list[str]:
    # Made-up archive rows for the test: a header, then numbered data lines.
    return ["station;Date;T"] + [f"{tag}{i:05d};20230101{i % 24:02d};{i / 10}" for i in range(n)]


def test_line_numbers_follow_file_order_across_splits(spark, scratch_dir):
    folder = f"{scratch_dir}/archives"
    os.makedirs(folder)
    plain, crlf, packed = _lines(3000, "P"), _lines(40, "C"), _lines(700, "G")
    with open(f"{folder}/plain.csv", "w") as fh:
        fh.write("\n".join(plain) + "\n")
    with open(f"{folder}/crlf.csv", "w", newline="") as fh:
        fh.write("\r\n".join(crlf))
    with gzip.open(f"{folder}/packed.csv.gz", "wt") as fh:
        fh.write("\n".join(packed) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_archive_files(spark, folder)
        got = sorted((os.path.basename(r.file_name), r.line_no, r.line) for r in df.collect())
        splits = spark.read.text(folder).rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert splits > 3
    want = sorted(
        [("plain.csv", i + 1, t) for i, t in enumerate(plain)]
        + [("crlf.csv", i + 1, t) for i, t in enumerate(crlf)]
        + [("packed.csv.gz", i + 1, t) for i, t in enumerate(packed)])
    assert got == want


@pytest.mark.parametrize("few_files", [archive.FEW_FILES, 0])
def test_lines_meet_their_header_whether_files_are_few_or_many(spark, monkeypatch, few_files):
    monkeypatch.setattr(archive, "FEW_FILES", few_files)
    header, good = ";".join(SOURCE_KEYS), "2023010112;A" + ";1.5" * 12
    # Made-up archive rows for the test, some of them broken on purpose.
    files = {"good": [header, good, good + ";", "20230101;A" + ";" * 12, "2023010112;" + ";" * 12, "\r", None],
             "short": [header.removesuffix(";VV"), good], "blank": [None, good]}
    lines = [(name, i, line) for name, texts in files.items() for i, line in enumerate(texts, 1)]
    lines += [("headless", 2, good), ("twice", 1, header), ("twice", 1, header), ("twice", 2, good), (None, 1, header), (None, 2, good)]
    lines = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    classified = archive.classify_lines(lines, count_first=True)
    found = sorted((str(r.file_name), r.line_no, str(r.reason)) for r in classified.collect())
    assert found == [("None", 2, "missing_column"), ("blank", 2, "cell_count"), ("good", 2, "None"), ("good", 3, "cell_count"),
                     ("good", 4, "bad_stamp"), ("good", 5, "no_station"), ("headless", 2, "missing_column"),
                     ("short", 2, "missing_column"), ("twice", 2, "None"), ("twice", 2, "None")]
    assert sorted(archive.archive_scan(lines).collect()) == sorted(archive.archive_scan(lines, classified).collect())
    # Lines are shuffled to their headers only if there are many files.
    assert ("hashpartitioning" in classified._jdf.queryExecution().executedPlan().toString()) == (few_files == 0)


def test_published_lines_are_parsed_once_and_shuffled_only_to_sort_them(spark, small_dir):
    plan = jobs.archive_publish(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
    assert plan.count("Exchange") == 1
    assert plan.index("AS value") < plan.index("Sort")  # a plan lists its last step first
