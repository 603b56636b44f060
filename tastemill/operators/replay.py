"""Replay of a mixed request log, where each request sees the effects of all earlier ones.

A document's existence, version and fields are computed with window functions over its requests. Versioned
updates are the exception, because each one's success depends on which earlier ones succeeded. They are
resolved first, by a fold over those requests alone, and the successful ones are then treated as plain updates.

A hot document's requests are split into segments, each summarized as a single state transition. Replaying
the summaries gives each segment its initial state, so all segments can then be replayed in parallel.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tastemill.functions.batches import Batches
from tastemill.operators.documents import (
    field_names,
    filter_requested_documents,
    add_missing_fields,
    exclude_documents,
)
from tastemill.operators.ordering import Timeline
from tastemill.session import checkpoint

VERBS = ["get", "insert", "update", "upsert", "update_versioned", "delete"]
WRITE_STATUSES = ["created", "updated", "deleted"]

# Synthetic verb that initializes the document, at the version in `creates`, before a segment's requests.
_OPEN = "open"

# A fold copies its accumulator at every step, so successes are counted first, then collected in chunks of this size.
_RUN = 128


def apply_history(
    documents: DataFrame, requests: DataFrame, missing_id_status: str = "invalid"
) -> DataFrame:
    """Replay the requests, returning `seq`, `doc_id`, `status` and the resulting version and fields for each.

    An insert without an id is assigned `new:<seq>`, so later requests and reruns can reference it. Other
    requests without an id get `missing_id_status`, and unknown verbs are `invalid`.
    """
    fields = field_names(documents)
    verb = F.col("verb")
    assigned_id = F.when(
        verb == "insert", F.concat(F.lit("new:"), F.col("seq").cast("string"))
    )
    requests = add_missing_fields(requests, documents).withColumn(
        "doc_id", F.coalesce("doc_id", assigned_id)
    )
    is_valid = F.col("doc_id").isNotNull() & verb.isNotNull() & verb.isin(VERBS)
    initial_version = (
        F.when(verb.isin("insert", "upsert"), 1).cast("bigint").alias("creates")
    )
    valid = requests.filter(is_valid).select(
        "doc_id", "seq", "verb", "expected_version", initial_version, *fields
    )

    timeline = Timeline.of(valid, "doc_id", "seq")
    log = timeline.segmented(
        _with_initial_states(
            valid.withColumn("life", F.col("seq")),
            filter_requested_documents(documents, valid),
        )
    )
    versioned_updates = valid.filter(verb == "update_versioned")
    if not versioned_updates.isEmpty():
        log = checkpoint(log)
        successful = _find_successful_updates(
            _with_versions(
                filter_requested_documents(log, versioned_updates), timeline
            ),
            timeline,
        )
        log = log.join(successful.withColumn("won", F.lit(True)), "seq", "left")
        log = log.withColumn("verb", F.when(F.col("won"), "update").otherwise(verb))

    states = _with_versions(log, timeline).withColumn("status", _request_status())
    with_writes = states.withColumns({name: _field_write(name) for name in fields})
    filled = timeline.fill_forward(with_writes, fields).filter(verb != _OPEN)
    history = filled.select(
        "seq", "doc_id", "status", "doc_version", *(f"{name}.{name}" for name in fields)
    )
    error_status = (
        F.when(verb.isin(VERBS), missing_id_status).otherwise("invalid").alias("status")
    )
    return history.unionByName(
        requests.filter(~is_valid).select("seq", "doc_id", error_status),
        allowMissingColumns=True,
    )


def table_after(documents: DataFrame, history: DataFrame) -> DataFrame:
    """Return the full table after applying the writes in `history`, the output of `apply_history`."""
    state = F.struct("doc_version", *field_names(documents))
    writes = history.filter(F.col("status").isin(WRITE_STATUSES))
    latest = (
        writes.groupBy("doc_id")
        .agg(F.max_by(state, "seq").alias("last"))
        .select("doc_id", "last.*")
    )
    return exclude_documents(documents, latest).unionByName(
        latest.filter(F.col("doc_version").isNotNull())
    )


def _request_status() -> Column:
    verb = F.col("verb")
    status = F.when(verb == _OPEN, _OPEN).when(
        ~F.col("found"), F.nvl2("creates", F.lit("created"), F.lit("missing"))
    )
    status_if_found = {
        "get": "found",
        "insert": "exists",
        "delete": "deleted",
        "update_versioned": "conflict",
    }
    for name, outcome in status_if_found.items():
        status = status.when(verb == name, outcome)
    return status.otherwise("updated")


def _field_write(field: str) -> Column:
    """Return the value a request writes to `field`, wrapped in a struct to distinguish a null write from no write."""
    status, value = F.col("status"), F.col(field)
    is_write = status.isin("created", "deleted") | (
        status.isin(_OPEN, "updated") & value.isNotNull()
    )
    return F.when(is_write, F.struct(F.when(status != "deleted", value).alias(field)))


def _with_initial_states(log: DataFrame, states: DataFrame) -> DataFrame:
    seed_rows = states.withColumnRenamed("doc_version", "creates").withColumn(
        "verb", F.lit(_OPEN)
    )
    return log.unionByName(seed_rows, allowMissingColumns=True)


def _with_versions(log: DataFrame, timeline: Timeline) -> DataFrame:
    """Run `_apply_state_transitions` over the log, treating every versioned update as failed."""

    def replay_segments(df: DataFrame) -> DataFrame:
        effects = {
            "clears": F.col("verb") == "delete",
            "adds": F.col("verb").isin("update", "upsert").cast("bigint"),
        }
        return _apply_state_transitions(
            df.withColumns(effects),
            Window.partitionBy("doc_id", "segment").orderBy("seq"),
        )

    if not timeline.cuts:
        return replay_segments(log)
    log = checkpoint(log)
    summaries = (
        replay_segments(log.filter(timeline.hot.match))
        .groupBy("doc_id", "segment")
        .agg(
            F.max("clears").alias("clears"),
            F.sum("adds").alias("adds"),
            F.max_by("doc_version", F.struct("seq")).alias("creates"),
            F.max_by("life", F.struct("seq")).alias("life"),
        )
    )
    window = Window.partitionBy("doc_id").orderBy("segment")
    prev_state = [
        F.lag(name).over(window).alias(name) for name in ("doc_version", "life")
    ]
    initial_states = (
        _apply_state_transitions(summaries, window)
        .select("doc_id", "segment", *prev_state)
        .dropna(subset="doc_version")
    )
    return checkpoint(replay_segments(_with_initial_states(log, initial_states)))


def _apply_state_transitions(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add whether the document existed before each transition (`found`), and the resulting `doc_version` and `life`.

    A transition first deletes the document if `clears` is set. If the document still exists, its version is
    incremented by `adds`. Otherwise it is created at version `creates`, unless that is null. Each creation
    starts a new generation of the document, identified by that transition's `life`.
    """
    preceding, cumulative = (
        window.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0)
    )
    exists_after = F.when(F.col("creates").isNotNull(), True).when(
        F.col("clears"), False
    )
    df = df.withColumn(
        "found",
        F.coalesce(
            F.last(exists_after, ignorenulls=True).over(preceding), F.lit(False)
        ),
    )
    still_exists = F.col("found") & ~F.col("clears")
    is_created = ~still_exists & F.col("creates").isNotNull()
    df = df.withColumn(
        "_added",
        F.sum(F.when(still_exists, F.col("adds")).otherwise(0)).over(cumulative),
    )
    new_generation = F.when(
        is_created, F.struct("life", (F.col("creates") - F.col("_added")).alias("base"))
    )
    generation = F.when(
        still_exists | is_created,
        F.last(new_generation, ignorenulls=True).over(cumulative),
    )
    return df.withColumns(
        {"doc_version": generation.base + F.col("_added"), "life": generation.life}
    )


def _find_successful_updates(states: DataFrame, timeline: Timeline) -> DataFrame:
    """Return the `seq` of every versioned update whose expected version matches the document's version.

    `lead` is the expected version minus the version computed without versioned updates. An update succeeds
    if exactly that many earlier versioned updates succeeded in the same document generation (`life`).
    """
    version_offset = F.try_subtract("expected_version", "doc_version").alias("lead")
    segment_keys = ["doc_id", "life", "segment"]
    updates = (
        states.filter("verb = 'update_versioned'")
        .select(*segment_keys, "seq", version_offset)
        .filter("lead >= 0")
    )
    rows = updates.withColumn("won_before", F.lit(0).cast("bigint"))
    if timeline.cuts:
        rows = rows.unionByName(
            _count_prior_successes(updates.filter(timeline.hot.match)),
            allowMissingColumns=True,
        )
    sorted_updates = F.sort_array(
        F.collect_list(F.when(F.col("seq").isNotNull(), F.struct("seq", "lead")))
    )
    by_segment = rows.groupBy(segment_keys).agg(
        sorted_updates.alias("claims"), F.max("won_before").alias("won_before")
    )
    chunks = F.transform(
        F.expr(f"sequence(1, size(claims), {_RUN})"),
        lambda start: F.slice("claims", start, _RUN),
    )

    def append_success_count(counts: Column, chunk: Column) -> Column:
        n_successes = F.aggregate(
            chunk,
            F.element_at(counts, -1),
            lambda acc, x: acc + (x.lead == acc).cast("int"),
        )
        return F.array_append(counts, n_successes)

    def append_if_successful(seqs: Column, update: Column) -> Column:
        return F.when(
            update.lead == F.col("won") + F.size(seqs), F.array_append(seqs, update.seq)
        ).otherwise(seqs)

    prior_counts = F.aggregate("runs", F.array("won_before"), append_success_count)
    by_chunk = by_segment.withColumn("runs", chunks).select(
        F.inline(F.arrays_zip("runs", prior_counts)).alias("run", "won")
    )
    return by_chunk.select(
        F.explode(
            F.aggregate("run", F.array().cast("array<bigint>"), append_if_successful)
        ).alias("seq")
    )


def _count_prior_successes(claims: DataFrame) -> DataFrame:
    """Count the versioned updates (`claims`) that succeeded before each segment, per hot document and generation."""
    key_schema = "doc_id string, life bigint, segment int"
    summaries = claims.groupBy("doc_id", "life", "segment").applyInArrow(
        _summarize_segment,
        f"{key_schema}, starts array<bigint>, landings array<bigint>",
    )
    ordered = summaries.repartition("doc_id", "life").sortWithinPartitions(
        "doc_id", "life", "segment"
    )
    return ordered.mapInArrow(
        _propagate_success_counts, f"{key_schema}, won_before bigint"
    )


def _summarize_segment(claims: pa.Table) -> pa.Table:
    """Summarize a segment's effect on the success count: an input >= `starts[i]` gives an output >= `landings[i]`."""
    end_by_start, start_by_end = {}, {}
    for offset in claims.sort_by([("seq", "descending")])["lead"].to_pylist():
        end_by_start[offset] = end_by_start.get(offset + 1, min(offset + 1, 2**63 - 1))
    for offset in sorted(end_by_start):
        start_by_end.setdefault(end_by_start[offset], offset)
    summary = claims.select(["doc_id", "life", "segment"])[:1]
    return summary.append_column(
        "starts", [[list(start_by_end.values())]]
    ).append_column("landings", [[list(start_by_end)]])


def _propagate_success_counts(summaries: Batches) -> Batches:
    """Propagate the success count through the sorted summaries, recording its value at the start of each segment."""
    current_key, n_successes = None, 0
    for batch in summaries:
        prior_counts = []
        for row_idx, key in enumerate(batch.select(["doc_id", "life"]).to_pylist()):
            if key != current_key:
                current_key, n_successes = key, 0
            prior_counts.append(n_successes)
            if position := np.searchsorted(
                batch["starts"][row_idx].values.to_numpy(), n_successes, side="right"
            ):
                n_successes = max(
                    n_successes, batch["landings"][row_idx][position - 1].as_py()
                )
        yield batch.drop_columns(["starts", "landings"]).append_column(
            "won_before", pa.array(prior_counts, pa.int64())
        )
