"""Parallel replay of the release switch log.

Whether a switch is accepted depends on the last accepted one, so replay appears to be sequential.
However, for any starting release, a block's first accepted call is one of at most sixteen candidates.
Each task therefore computes the state transition for every candidate, these small summaries are
chained, and then every block is replayed in parallel from its actual starting release.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helprank.functions.stamps import without_extension
from helprank.operators.calls import deduplicate_calls
from helprank.operators.ordered import as_of_join, in_blocks

ACCEPTED = "accepted"


class ReleaseNames(NamedTuple):
    """The model version and snapshots in a release. All three are None when nothing is published."""

    model_version: str | None = None
    user_snapshot: str | None = None
    request_snapshot: str | None = None


_REJECTION_REASONS = ("same_model", "same_user_data", "same_request_data")
_TRANSITIONS_SCHEMA = (
    "block int, course_no int, first array<string>, last array<string>, accepted bigint"
)


def get_release_decision(current: ReleaseNames, proposed: ReleaseNames) -> str:
    """Return `ACCEPTED` if all three names change, else the rejection reason. Rollbacks may reuse earlier names."""
    if None in proposed:
        return "invalid"
    return next(
        (
            reason
            for reason, old, new in zip(_REJECTION_REASONS, current, proposed)
            if old == new
        ),
        ACCEPTED,
    )


def replay_release_log(release_calls: DataFrame) -> DataFrame:
    """Return each distinct call with its `decision` and the `model_version` and `release_no` in effect after it."""
    names = F.array(
        without_extension(F.col("model_name")),
        "user_data_name",
        "help_request_data_name",
    )
    calls = deduplicate_calls(release_calls).select(
        "call_id", "called_at", names.alias("names")
    )
    blocks = in_blocks(calls, ["called_at", "call_id"])
    start_states = _chain_transitions(
        sorted(
            blocks.select("block", "names")
            .mapInArrow(_enumerate_transitions, _TRANSITIONS_SCHEMA)
            .collect()
        )
    )

    def replay_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            if current is None:
                block = batch["block"][0].as_py()
                current, release_no = start_states[
                    max(start for start in start_states if start <= block)
                ]
            rows = []
            for proposed in batch["names"].to_pylist():
                decision = get_release_decision(current, proposed)
                if decision == ACCEPTED:
                    current, release_no = proposed, release_no + 1
                rows.append((decision, current[0], release_no))
            decisions, versions, release_numbers = zip(*rows)
            yield (
                batch.append_column("decision", pa.array(decisions))
                .append_column("model_version", pa.array(versions, pa.string()))
                .append_column("release_no", pa.array(release_numbers))
            )

    schema = f"{blocks.schema.toDDL()}, decision string, model_version string, release_no bigint"
    return blocks.mapInArrow(replay_block, schema).drop("block")


def get_accepted_releases(decisions: DataFrame) -> DataFrame:
    """Return the releases accepted by `replay_release_log`, with their number, timestamp and three names."""
    return decisions.filter(F.col("decision") == ACCEPTED).selectExpr(
        "release_no",
        "called_at",
        "model_version",
        "names[1] AS user_snapshot",
        "names[2] AS request_snapshot",
    )


def with_current_release(calls: DataFrame, releases: DataFrame) -> DataFrame:
    """Add the version, number and age of the release that was current at each call's `called_at`."""
    joined = as_of_join(
        calls,
        releases.select("called_at", "release_no", "model_version"),
        "called_at",
        "release_no",
    )
    age_expr = "(unix_micros(called_at) - unix_micros(state.called_at)) div 1000000 AS release_age_seconds"
    return joined.selectExpr(
        *calls.columns, "state.model_version", "state.release_no", age_expr
    )


def _enumerate_transitions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute a block's final release and accepted count for each call that could be accepted first.

    `pending_starts` holds the starting releases that would have rejected every call so far, with None as a
    wildcard for an unconstrained name. Each branches into at most 3, then 2, then 1 others.
    """
    pending_starts, transitions, block = {ReleaseNames()}, [], None
    for batch in batches:
        block = batch["block"][0].as_py()
        for proposed in batch["names"].to_pylist():
            for transition in transitions:
                if get_release_decision(transition["last"], proposed) == ACCEPTED:
                    transition.update(
                        last=proposed, accepted=transition["accepted"] + 1
                    )
            if accepting_starts := {
                start
                for start in pending_starts
                if get_release_decision(start, proposed) == ACCEPTED
            }:
                transitions.append(
                    dict(
                        block=block,
                        course_no=len(transitions),
                        first=proposed,
                        last=proposed,
                        accepted=1,
                    )
                )
                pending_starts = (pending_starts - accepting_starts) | {
                    start._replace(**{field: proposed_name})
                    for start in accepting_starts
                    for field, start_name, proposed_name in zip(
                        ReleaseNames._fields, start, proposed
                    )
                    if start_name is None
                }
    if transitions:
        names_type = pa.list_(pa.string())
        schema = pa.schema(
            dict(
                block=pa.int32(),
                course_no=pa.int32(),
                first=names_type,
                last=names_type,
                accepted=pa.int64(),
            )
        )
        yield pa.RecordBatch.from_pylist(transitions, schema)


def _chain_transitions(transitions: Iterable) -> dict[int, tuple[ReleaseNames, int]]:
    """Return the release and release number in effect from each block onward. `transitions` must be sorted."""
    current, release_no = ReleaseNames(), 0
    start_states = {0: (current, release_no)}
    for block, candidates in groupby(transitions, key=lambda t: t.block):
        if selected := next(
            (
                t
                for t in candidates
                if get_release_decision(current, t.first) == ACCEPTED
            ),
            None,
        ):
            current, release_no = (
                ReleaseNames(*selected.last),
                release_no + selected.accepted,
            )
            start_states[block + 1] = (current, release_no)
    return start_states
