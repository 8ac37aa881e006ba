"""Tests for scanning a directory of many small files."""

from tallyline.sources.files import scan_files
from tests.builders import values


def test_small_files_are_packed_into_few_partitions(spark, tmp_path):
    for number in range(1_000):
        (tmp_path / f"{number}.txt").write_text(str(number))

    files = scan_files(spark, str(tmp_path))

    actual = values(files, "int(string(file_bytes))", "spark_partition_id()")
    assert [number for number, _ in actual] == list(range(1_000))
    assert len({partition_id for _, partition_id in actual}) <= 8
