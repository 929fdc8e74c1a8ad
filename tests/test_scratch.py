"""Verify that scratch space is released when a context manager exits."""

from pathlib import Path

import pytest

from tillroll.session import run_in_parallel
from tillroll.sources.scratch import (
    Intermediates,
    materialize,
    releasing_intermediates,
    create_temporary_folder,
)


@pytest.fixture
def new_folders(spark):
    """Return a function that counts the scratch folders added since the test started."""
    scratch_root = Path(create_temporary_folder(spark).path).parent
    existing_folders = set(scratch_root.iterdir())
    return lambda: len(set(scratch_root.iterdir()) - existing_folders)


def test_context_removes_only_its_own_intermediate_tables(spark, new_folders):
    before_df = materialize(spark.range(1))
    with releasing_intermediates():
        outer_df = materialize(spark.range(2))
        with releasing_intermediates(), Intermediates() as scratch:
            scratch.keep(scratch.table(spark.range(3)))
            run_in_parallel(spark, lambda size: materialize(spark.range(size)), [4, 5])
            assert new_folders() == 5
        assert (new_folders(), outer_df.count()) == (2, 2)
    after_df = materialize(spark.range(6))
    assert (new_folders(), before_df.count(), after_df.count()) == (2, 1, 6)


def test_context_cleans_up_on_failure(spark, new_folders):
    with pytest.raises(
        Exception, match="stopped for the test"
    ), releasing_intermediates():
        df = materialize(spark.range(1))
        materialize(df.filter("raise_error('stopped for the test') IS NULL"))
    assert new_folders() == 0
