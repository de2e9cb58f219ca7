"""Test that results are unchanged when failed tasks are retried with a different row order."""

import pyarrow as pa
import pytest
from pyspark import TaskContext

from centwise import allocate
from centwise.operators import allocation_rules, allocation_views, audit
from centwise.operators.allocation_joins import allocate_by_joins
from centwise.sources.catalog import load_events_and_totals
from tests.comparison import collect_multiset


def inject_task_failures(df):
    """Make each task reading `df` fail midway, then emit its rows in reverse order on retry."""

    def fail_first_attempt(batches):
        table = pa.Table.from_batches(batches)
        if TaskContext.get().attemptNumber() == 0:
            yield from table[: len(table) // 2].to_batches()
            raise ConnectionError("executor lost")
        yield from table[::-1].to_batches()

    return df.mapInArrow(fail_first_attempt, df.schema)


@pytest.mark.parametrize(
    "operator",
    [
        allocate,
        allocate_by_joins,
        allocation_rules.allocate_largest_remainder,
        allocation_views.running_totals,
        audit.events_left_out,
    ],
)
@pytest.mark.usefixtures("large_scale_plans", "many_slices")
def test_results_are_deterministic_across_task_retries(spark, awkward_dir, operator):
    events, totals = load_events_and_totals(spark, awkward_dir)
    assert collect_multiset(
        operator(inject_task_failures(events), totals)
    ) == collect_multiset(operator(events, totals))
