"""Published tables: found by name, whole at any time, replaced by a later run only once it is complete."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loupe.session import results


def test_a_later_run_replaces_the_table_and_earlier_results_stay_readable(spark):
    tables = results(spark, "test_published")
    first = tables.write(spark.range(3), "numbers")
    tables.write(spark.range(10, 12), "numbers")
    again = results(spark, "test_published").read("numbers")
    assert sorted(r[0] for r in again.collect()) == [10, 11]
    assert first.count() == 3


def test_a_run_that_stops_halfway_changes_nothing(spark):
    tables = results(spark, "test_published")
    tables.write(spark.range(4), "stopped")
    with pytest.raises(Exception, match="made to fail"):
        tables.write(spark.range(50).select(F.when(F.col("id") > 40, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id"))), "stopped")
    assert results(spark, "test_published").read("stopped").count() == 4


def test_a_table_can_be_made_from_its_former_version(spark):
    tables = results(spark, "test_published")
    tables.write(spark.range(2), "grown")
    tables.write(tables.read("grown").unionByName(spark.range(5, 6)), "grown")
    assert sorted(r[0] for r in tables.read("grown").collect()) == [0, 1, 5]


def test_an_unknown_name_is_an_error(spark):
    with pytest.raises(FileNotFoundError, match="never_written"):
        results(spark, "test_published").read("never_written")
