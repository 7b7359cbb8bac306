"""Run a finite automaton over a sequence that is partitioned across tasks."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, max_by

from gymfold.sources.scratch import sized


def compute_entry_states(
    rows: DataFrame, by: str, chunk_col: str, order: str, initial_state: int
) -> DataFrame:
    """Compute the ``state`` before each row, starting each ``by`` group in ``initial_state``.

    A row's ``moves`` is a transition array mapping each state to the next. Groups are split into
    chunks that each fit in one task, and are ordered by ``chunk_col``, then ``order``. Transitions
    are composed within each chunk for all possible states, and then across chunks.
    """
    row_transitions = sized(_compose_transitions(rows, [by, chunk_col], order))
    chunks = row_transitions.groupBy(by, chunk_col).agg(
        max_by("through", order).alias("moves")
    )
    entry_states = _compose_transitions(chunks, [by], chunk_col).select(
        by, chunk_col, col("before")[initial_state].alias("entry")
    )
    state = get("before", col("entry")).alias("state")
    return row_transitions.join(entry_states, [by, chunk_col]).select(
        by, chunk_col, order, state
    )


def _compose_transitions(rows: DataFrame, by: Sequence[str], order: str) -> DataFrame:
    """Compute exclusive (``before``) and inclusive (``through``) prefix scans of ``moves`` per group."""
    keys = [*by, order]

    def compose_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(order)
        transitions = (
            group["moves"].combine_chunks().flatten().to_numpy().reshape(len(group), -1)
        )
        states = np.vstack(
            [np.arange(transitions.shape[1], dtype=transitions.dtype), transitions]
        )
        for stride in (1 << level for level in range(len(group).bit_length())):
            states[stride:] = np.take_along_axis(
                states[stride:], states[:-stride], axis=1
            )
        offsets = np.arange(0, states.size + 1, transitions.shape[1], dtype=np.int32)
        prefixes = pa.ListArray.from_arrays(offsets, states.ravel())
        composed = {"before": prefixes[:-1], "through": prefixes[1:]}
        return pa.table({key: group[key] for key in keys} | composed)

    key_schema = ", ".join(map(" ".join, rows.select(*keys).dtypes))
    output_schema = f"{key_schema}, before array<int>, through array<int>"
    return (
        rows.select(*keys, "moves")
        .groupBy(*by)
        .applyInArrow(compose_group, output_schema)
    )
