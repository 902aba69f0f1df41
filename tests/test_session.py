"""Intermediate tables."""

from pathlib import Path

import pytest

from stagegate.session import materialize, temporary_tables


def folder_of(df) -> Path:
    return Path(df.inputFiles()[0].removeprefix("file://")).parent


def test_temporary_tables_go_and_others_stay(spark):
    kept = materialize(spark.range(3), "kept")
    with temporary_tables(spark):
        gone = folder_of(materialize(spark.range(4), "gone"))
        assert gone.exists()
    assert not gone.exists() and kept.count() == 3
    with pytest.raises(ValueError), temporary_tables(spark):
        gone = folder_of(materialize(spark.range(4), "gone"))
        raise ValueError
    assert not gone.exists()
