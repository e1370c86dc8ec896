"""A table that is written again stays readable at every moment."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from staymart.session import new_work_dir
from staymart.sources.tables import current_path, fs_path, read_table, write_table


def test_a_stopped_write_leaves_the_last_complete_table(spark):
    path = f"{new_work_dir(spark, 'versions')}/bookings"
    with pytest.raises(FileNotFoundError):
        read_table(spark, path)
    assert write_table(spark.range(3), path) == path
    earlier = read_table(spark, path)
    failing = spark.range(4).select(F.when(F.col("id") == 2, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        write_table(failing, path)
    assert read_table(spark, path).count() == 3
    # A write that was killed leaves a folder without its completion mark.
    killed = write_table(spark.range(5), path)
    fs, mark = fs_path(spark, f"{killed}/_SUCCESS")
    fs.delete(mark, False)
    assert read_table(spark, path).count() == 3
    write_table(spark.range(6), path)
    assert read_table(spark, path).count() == 6 and earlier.count() == 3


def test_a_stopped_first_write_is_replaced_in_place(spark):
    path = f"{new_work_dir(spark, 'versions')}/bookings"
    fs, mark = fs_path(spark, f"{write_table(spark.range(5), path)}/_SUCCESS")
    fs.delete(mark, False)
    assert current_path(spark, path) is None
    assert write_table(spark.range(2), path) == path and read_table(spark, path).count() == 2


def test_other_files_are_not_overwritten(spark):
    path = f"{new_work_dir(spark, 'versions')}/letters"
    fs, folder = fs_path(spark, f"{path}/letter.txt")
    fs.create(folder).close()
    with pytest.raises(ValueError, match="refusing"):
        write_table(spark.range(1), path)
