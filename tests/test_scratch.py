"""Test cleanup of the intermediate tables that operators write to the shared scratch directory."""

import pytest

from tests.support import Stopped, list_scratch_tables
from trackloom.sources.scratch import (
    release_materialized,
    freeing_its_steps,
    materialize,
)


@freeing_its_steps
def doubled(numbers):
    first_df = materialize(numbers)
    second_df = materialize(first_df)
    release_materialized(first_df)
    return materialize(second_df.selectExpr("2 * id AS id"))


def test_retains_only_input_and_outermost_result(spark):
    numbers = materialize(spark.range(3))
    tables_before = list_scratch_tables(spark)
    result_df = freeing_its_steps(lambda: doubled(doubled(numbers)))()
    assert len(list_scratch_tables(spark) - tables_before) == 1
    assert (
        sorted(row.id for row in result_df.collect()) == [0, 4, 8]
        and numbers.count() == 3
    )


def test_passthrough_table_is_not_released(spark):
    numbers = materialize(spark.range(3))
    freeing_its_steps(lambda: doubled(freeing_its_steps(lambda: numbers)()))()
    assert numbers.count() == 3


def test_failed_operator_cleans_up_scratch_tables(spark):
    @freeing_its_steps
    def failing_operator():
        doubled(spark.range(3))
        raise Stopped

    tables_before = list_scratch_tables(spark)
    with pytest.raises(Stopped):
        failing_operator()
    assert list_scratch_tables(spark) == tables_before
