"""Detect faults in chat transcripts and repair their role order at minimum edit cost.

Turns are processed in *segments* of bounded length. A typical conversation fits in one segment and
needs one shuffle. Longer conversations are range-partitioned across tasks and split into several
segments. Each segment is summarized by the cost and rank of its optimal path between every pair of
states, which is enough to select the boundary states. The segments are then repaired in parallel,
in the same way as unsplit conversations.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gablecast.llm import edit_paths
from gablecast.llm.batches import split_ranges_by_size
from gablecast.llm.edit_paths import (
    ASKED,
    EDITS,
    EMPTY,
    IMPOSSIBLE,
    ROLE_INITIALS,
    STATES,
    EditPaths,
)
from gablecast.llm.frames import broadcast_if_small
from gablecast.workspace import materialize

SEGMENT_TURNS = 1024
# Penalty for retaining a turn with each fault. Only the first matching fault applies.
FAULT_COSTS = {
    "blank": IMPOSSIBLE,
    "duplicate": IMPOSSIBLE,
    "truncated": edit_paths.TRUNCATION_COST,
}

_TURNS_PER_BATCH = 2**14
_SORT_COLUMNS = ("conv_id", "turn", "role", "text")
_COUNT_COLUMNS = ("gaps", *FAULT_COSTS, "illegal", "cost")
_CLOSING_SEGMENT = 2**63 - 1
_LAST_TURN_TYPE = "struct<turn long, initial string>"
_WHITE_SPACE = " \t\n\x0b\x0c\r"


@dataclass(frozen=True)
class ConversationRepair:
    """Repaired segments of single-segment (``whole``) and multi-segment (``cut``) conversations."""

    whole: DataFrame
    cut: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, segment_turns: int = SEGMENT_TURNS
    ) -> "ConversationRepair":
        """Repair rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

        A turn is *blank* if it contains only whitespace, a *duplicate* if an earlier turn has the
        same role and text, and *truncated* unless it ends in one of ``.!?``. Keeping a turn costs
        0, changing its role to user or assistant 1, deleting it 2, and inserting an empty turn 5.
        Blank and duplicate turns must be deleted; retaining a truncated turn adds a penalty of 5.
        The repaired role initials must match ``(s?(ua)+)?``. Ties in cost are broken by the ASCII
        order of the edit codes, regardless of ``segment_turns``.

        A null role or text is treated as a single space. Null turn numbers sort first, and ties are
        ordered by role and then text, so a repeated row is a duplicate directly after its original.
        Rows with a null ``conv_id`` form one conversation. Text length is unrestricted. Empty input
        produces no rows.
        """
        filled_cols = (
            F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")
        )
        turns = df.select(
            F.col("conv_id").cast("long"), F.col("turn").cast("long"), *filled_cols
        )
        turn_counts = turns.groupBy(F.col("conv_id").alias("long_id")).count()
        long_convs = materialize(
            turn_counts.where(F.col("count") > segment_turns), "long-conversations"
        )
        if long_convs.isEmpty():
            return cls(_repair_segments(_build_single_segments(turns)), None)
        join_args = broadcast_if_small(long_convs, F.lit(64)), F.expr(
            "conv_id <=> long_id"
        )
        split_segments = _split_into_segments(
            turns.join(*join_args, "left_semi"), segment_turns
        )
        return cls(
            _repair_segments(
                _build_single_segments(turns.join(*join_args, "left_anti"))
            ),
            _repair_segments(split_segments),
        )

    def turns(self) -> DataFrame:
        """Return the repaired turns; ``segment`` and ``place`` give their order in a conversation.

        Each row has the ``role``, ``text``, applied ``edit`` and original ``turn`` number.
        """
        segments = self.whole if self.cut is None else self.whole.unionByName(self.cut)
        exploded = segments.select("conv_id", "segment", F.posexplode("repaired"))
        return exploded.select(
            "conv_id", "segment", F.col("pos").alias("place"), "col.*"
        )

    def report(self) -> DataFrame:
        """Return each conversation's fault counts, repair ``cost``, ``audit`` string and digest.

        ``gaps`` counts missing turn numbers between the minimum and maximum, or is null if the
        count overflows a long. ``illegal`` counts invalid role transitions between adjacent turns.
        ``repaired_sha256`` is the hash of the repaired turns formatted as ``role:text`` lines.
        """
        digest = F.sha2(F.array_join("lines", "\n"), 256).alias("repaired_sha256")
        report = _compute_segment_findings(self.whole).select(
            "conv_id", *_COUNT_COLUMNS, "audit", digest
        )
        if self.cut is not None:
            report = report.union(
                _aggregate_findings(_compute_segment_findings(self.cut), report.schema)
            )
        return report.withColumn("gaps", F.col("gaps").try_cast("long"))


def _build_single_segments(turns: DataFrame) -> DataFrame:
    """Build one segment per conversation, with entry state ``EMPTY`` and any valid exit state."""
    dedup_window = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    segment_cols = {
        "segment": F.lit(0).cast("long"),
        "is_first": F.row_number().over(dedup_window) == 1,
    }
    return _group_turns_by_segment(
        turns.repartition("conv_id").withColumns(segment_cols)
    ).withColumns(
        {
            "closes": F.lit(True),
            "entry": F.lit(EMPTY),
            "exit": F.lit(None).cast("int"),
            "previous": F.lit(None).cast(_LAST_TURN_TYPE),
        }
    )


def _split_into_segments(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Split conversations into segments, append an empty closing one, and add boundary states."""
    indexed = materialize(_assign_positions(turns, segment_turns), "placed-turns")
    first_seen = indexed.groupBy("conv_id", "role", F.sha2("text", 256)).agg(
        F.min("place").alias("at")
    )
    segment_cols = {
        "segment": F.expr(f"place DIV {segment_turns}"),
        "is_first": F.col("at").isNotNull(),
    }
    flagged = indexed.join(
        first_seen.select("at"), F.expr("place = at"), "left"
    ).withColumns(segment_cols)
    grouped = materialize(_group_turns_by_segment(flagged), "segments")
    closing = grouped.select("conv_id", F.lit(_CLOSING_SEGMENT), F.array()).distinct()
    segments = grouped.union(closing).withColumn(
        "closes", F.col("segment") == _CLOSING_SEGMENT
    )

    last_turn = F.try_element_at("turns", F.lit(-1))
    last_turn_info = F.struct(
        last_turn["turn"].alias("turn"), last_turn["initial"].alias("initial")
    )
    summaries = segments.select(
        "conv_id",
        "segment",
        last_turn_info.alias("last"),
        _transition_costs().alias("by"),
    )
    schema = f"conv long, number long, entry int, exit int, previous {_LAST_TURN_TYPE}"
    boundary_states = _sort_segments(summaries).mapInArrow(
        _select_boundary_states, schema
    )
    join_condition = F.expr("conv_id <=> conv AND segment = number")
    return segments.join(boundary_states, join_condition).drop("conv", "number")


def _assign_positions(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Add a ``place`` column that increases monotonically in turn order.

    Identical rows are also spread across partitions to avoid skew.
    """
    chunks_expr = f"explode(sequence(0, count - 1, {segment_turns})) AS dealt"
    copies_expr = f"explode(sequence(1, least(count - dealt, {segment_turns})))"
    chunks = turns.groupBy(*_SORT_COLUMNS).count().selectExpr("*", chunks_expr)
    sorted_chunks = chunks.repartitionByRange(
        *_SORT_COLUMNS, "dealt"
    ).sortWithinPartitions(*_SORT_COLUMNS)
    position = F.monotonically_increasing_id().alias("place")
    return sorted_chunks.selectExpr(*_SORT_COLUMNS, copies_expr).select(
        *_SORT_COLUMNS, position
    )


def _sort_segments(segments: DataFrame) -> DataFrame:
    return segments.repartition("conv_id").sortWithinPartitions("conv_id", "segment")


def _group_turns_by_segment(flagged_turns: DataFrame) -> DataFrame:
    """Collect each segment's ``turns`` in order, annotated with role initial and fault type."""
    last_char = F.right(F.rtrim("text", F.lit(_WHITE_SPACE)), F.lit(1))
    fault = (
        F.when(last_char == "", "blank")
        .when(~F.col("is_first"), "duplicate")
        .when(~last_char.isin(*".!?"), "truncated")
    )
    turn = F.struct(
        *_SORT_COLUMNS[1:],
        (~F.col("is_first")).alias("is_later"),
        F.left("role", F.lit(1)).alias("initial"),
        fault.alias("fault"),
    )
    sorted_turns = F.sort_array(F.collect_list(turn))
    return flagged_turns.groupBy("conv_id", "segment").agg(sorted_turns.alias("turns"))


def _compute_edit_paths(
    initials: pa.ListArray, faults: pa.ListArray, closes: pa.Array
) -> Iterator[tuple[slice, EditPaths]]:
    """Yield optimal edit paths for a batch of segments, in chunks with a bounded turn count."""
    sizes = pc.list_value_length(initials).to_numpy().astype(np.int64)
    penalties = np.array([*FAULT_COSTS.values(), 0])

    def encode_labels(lists: pa.ListArray, categories: Iterable[str]) -> np.ndarray:
        categories = pa.array(list(categories))
        return (
            pc.index_in(lists.flatten(), categories)
            .fill_null(len(categories))
            .to_numpy()
        )

    for start, end in split_ranges_by_size(sizes + 1, _TURNS_PER_BATCH):
        chunk = slice(start, end)
        turn_arrays = (
            encode_labels(initials[chunk], ROLE_INITIALS),
            penalties[encode_labels(faults[chunk], FAULT_COSTS)],
        )
        yield chunk, EditPaths(
            *turn_arrays, sizes[chunk], closes[chunk].to_numpy(zero_copy_only=False)
        )


def _transition_costs() -> Column:
    """Compute the cost and rank of a segment's optimal path for each entry and exit state pair."""

    @F.arrow_udf("costs array<int>, ranks array<int>")
    def compute_transitions(
        initials: pa.Array, faults: pa.Array, closes: pa.Array
    ) -> pa.Array:
        tables = zip(
            *(
                (p.costs, p.ranks)
                for _, p in _compute_edit_paths(initials, faults, closes)
            )
        )
        offsets = np.arange(len(closes) + 1, dtype=np.int32) * len(STATES) ** 2
        flat_tables = (
            np.concatenate(table).ravel().astype(np.int32) for table in tables
        )
        lists = [pa.ListArray.from_arrays(offsets, values) for values in flat_tables]
        return pa.StructArray.from_arrays(lists, ["costs", "ranks"])

    return compute_transitions("turns.initial", "turns.fault", "closes")


def _group_by_conversation(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[dict]]]:
    return groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("conv_id")
    )


def _select_boundary_states(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Select each segment's entry and exit states on the conversation's optimal path.

    As in the Viterbi algorithm, one survivor path is kept per state. Survivors are sorted by the
    order of the paths they extend and then by rank within the segment, which is equivalent to
    sorting them by audit string.
    """
    last_turn_type = pa.struct({"turn": pa.int64(), "initial": pa.string()})
    for conv_id, segments in _group_by_conversation(batches):
        survivors, backpointers, segment_ids, last_turns = [(0, EMPTY)], [], [], [None]
        for segment in segments:
            costs, ranks = np.reshape(
                list(segment["by"].values()), (2, len(STATES), -1)
            )
            candidates = (
                [
                    (
                        cost + int(costs[entry, state]),
                        order,
                        ranks[entry, state],
                        entry,
                        state,
                    )
                    for order, (cost, entry) in enumerate(survivors)
                    if costs[entry, state] < IMPOSSIBLE
                ]
                for state in STATES
            )
            best_paths = sorted(
                (min(paths) for paths in candidates if paths), key=itemgetter(1, 2)
            )
            survivors = [(cost, state) for cost, *_, state in best_paths]
            backpointers.append({state: entry for *_, entry, state in best_paths})
            segment_ids.append(segment["segment"])
            last_turns.append(segment["last"])
        states = [min(survivors, key=itemgetter(0))[1]]
        for predecessors in reversed(backpointers):
            states.append(predecessors[states[-1]])
        yield pa.record_batch(
            {
                "conv": pa.repeat(pa.scalar(conv_id, pa.int64()), len(segment_ids)),
                "number": pa.array(segment_ids, pa.int64()),
                "entry": pa.array(states[:0:-1], pa.int32()),
                "exit": pa.array(states[-2::-1], pa.int32()),
                "previous": pa.array(last_turns[:-1], last_turn_type),
            }
        )


def _repair_segments(segments: DataFrame) -> DataFrame:
    """Add each segment's ``cost``, ``audit`` and ``repaired`` turns. Turn text stays in the JVM."""

    @F.arrow_udf("cost long, edits array<struct<edit string, at long, role string>>")
    def find_optimal_path(
        initials: pa.Array,
        faults: pa.Array,
        closes: pa.Array,
        entry: pa.Array,
        exit: pa.Array,
    ) -> pa.Array:
        results = []
        entries = entry.to_numpy()
        exits = exit.fill_null(-1).to_numpy()
        for chunk, paths in _compute_edit_paths(initials, faults, closes):
            resolved_exits = np.where(
                exits[chunk] < 0, paths.best_exits(entries[chunk]), exits[chunk]
            )
            path = paths.follow(entries[chunk], resolved_exits)
            roles = pc.if_else(path.states == ASKED, "assistant", "user")
            fields = [pa.array(list(EDITS)).take(path.edits), path.turns, roles]
            edits = pa.StructArray.from_arrays(fields, ["edit", "at", "role"])
            costs = paths.costs[
                np.arange(len(resolved_exits)), entries[chunk], resolved_exits
            ].astype(np.int64)
            fields = [
                costs,
                pa.ListArray.from_arrays(path.bounds.astype(np.int32), edits),
            ]
            results.append(pa.StructArray.from_arrays(fields, ["cost", "edits"]))
        return pa.concat_arrays(results)

    def apply_edit(step: Column) -> Column:
        source = F.when(step["edit"] != "I", F.get("turns", step["at"].cast("int")))
        return F.struct(
            F.when(step["edit"] == "K", source["role"])
            .otherwise(step["role"])
            .alias("role"),
            F.coalesce(source["text"], F.lit("")).alias("text"),
            step["edit"].alias("edit"),
            source["turn"].alias("turn"),
        )

    path = find_optimal_path("turns.initial", "turns.fault", "closes", "entry", "exit")
    non_delete_edits = F.filter("path.edits", lambda step: step["edit"] != "D")
    return segments.withColumn("path", path).select(
        "conv_id",
        "segment",
        "previous",
        "turns",
        "path.cost",
        F.array_join("path.edits.edit", "").alias("audit"),
        F.transform(non_delete_edits, apply_edit).alias("repaired"),
    )


def _compute_segment_findings(segments: DataFrame) -> DataFrame:
    """Compute report metrics for each segment, including its boundary with the previous segment."""

    def count_matching(
        values: Column | str, condition: Callable[[Column], Column]
    ) -> Column:
        return F.size(F.filter(values, condition)).cast("long")

    def count_fault(fault: str) -> Column:
        return count_matching("turns.fault", lambda value: value == fault).alias(fault)

    turn_numbers = F.array_compact(
        F.array_prepend("turns.turn", F.col("previous.turn"))
    )
    span = F.array_max(turn_numbers).cast("decimal(30)") - F.array_min(turn_numbers) + 1
    prev_initials = F.array_prepend("turns.initial", F.col("previous.initial"))
    role_pairs = F.zip_with(
        prev_initials, "turns.initial", lambda prev, curr: F.concat(prev, curr)
    )
    lines = F.transform(
        "repaired", lambda turn: F.concat_ws(":", turn["role"], turn["text"])
    )
    return segments.select(
        "conv_id",
        "segment",
        F.coalesce(span - F.size(F.array_distinct(turn_numbers)), F.lit(0)).alias(
            "gaps"
        ),
        *map(count_fault, FAULT_COSTS),
        count_matching(role_pairs, lambda pair: ~pair.isin("su", "ua", "au")).alias(
            "illegal"
        ),
        "cost",
        "audit",
        lines.alias("lines"),
    )


def _aggregate_findings(findings: DataFrame, schema: StructType) -> DataFrame:
    """Aggregate segment findings by conversation.

    The digest is updated incrementally, so text must arrive in order but need not all be in memory.
    """
    arrow_schema = to_arrow_schema(schema)

    def merge_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, segments in _group_by_conversation(batches):
            totals, audits, digest, separator = (
                dict.fromkeys(_COUNT_COLUMNS, 0),
                [],
                sha256(),
                b"",
            )
            for segment in segments:
                totals = {name: total + segment[name] for name, total in totals.items()}
                audits.append(segment["audit"])
                for line in segment["lines"]:
                    digest.update(separator + line.encode())
                    separator = b"\n"
            repair = {"audit": "".join(audits), "repaired_sha256": digest.hexdigest()}
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **totals, **repair}], arrow_schema
            )

    return _sort_segments(findings).mapInArrow(merge_segments, schema)
