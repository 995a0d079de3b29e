"""Train several forests concurrently in rounds, with one scan of the encoded table per round.

The table is encoded and partitioned once. Each round sends the latest trees to the tasks and
collects proposed tree shapes and per-leaf totals; rows are never collected to the driver. Residuals
are checkpointed once that is cheaper than replaying trees, and are cogrouped with their blocks
without shuffling the blocks.

Residuals and totals are integers, so the trees do not depend on the number of cores, on when
residuals are checkpointed, or on the order in which tasks finish or are retried.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gablecast.operators.array_sums import (
    PARTIAL_SCHEMA,
    sum_and_finalize,
    max_source_tasks,
    partial_sum,
)
from gablecast.operators.boosting.blocks import RowEncoding, pack
from gablecast.operators.boosting.growth import ForestBuilder
from gablecast.operators.boosting.shapes import (
    SPLIT,
    PrunedTrees,
    Limits,
    prune_trees,
    downcast_integers,
    concat_shapes,
)
from gablecast.operators.boosting.snapshots import Snapshots
from gablecast.operators.boosting.steps import HoldoutEvaluator, BlockStep, BoostingStep
from gablecast.workspace import cached, checkpoint

# Checkpointing residuals takes about as long as routing this many rows through a tree in one task.
ROWS_WORTH_A_CHECKPOINT = 2**25
# Limits on the number of concurrently trained forests and on their total residuals per block.
MAX_PROPOSERS = 200
MAX_RESIDUALS_PER_BLOCK = 2**23

# Approximate cost of applying a tree proposed by another task, relative to proposing it.
_RESIDUAL_UPDATE_COST = 0.12
_MIN_BINS_PER_TASK = 2**14
# Limit on task waves when replicas are added only to keep all cores busy.
_MAX_TASK_WAVES = 3


@dataclass(frozen=True)
class Layout:
    """Describes how work is distributed across tasks. The layout does not affect results.

    A table with fewer blocks than cores is replicated ``copies`` times. Each forest runs on
    ``spread`` consecutive replicas of a block, starting at its ``home`` replica, and the block's
    proposers are divided among them. With several forests, tables with more blocks are also
    replicated if the last wave of tasks would otherwise leave cores idle.
    """

    blocks: int
    copies: int
    spread: int
    partitions: int
    block_rows: int

    @classmethod
    def of(
        cls, spark: SparkSession, row_count: int, growths: Sequence[ForestBuilder]
    ) -> "Layout":
        blocks = growths[0].run.blocks
        proposers = max(b.run.proposers for b in growths)
        block_proposers = math.ceil(proposers / blocks)
        cores = spark.sparkContext.defaultParallelism
        max_tasks = (
            sum(row_count * len(b.features) for b in growths) // _MIN_BINS_PER_TASK
        )
        replicas = max(
            min(cores // blocks, block_proposers * len(growths), max_tasks), 1
        )

        def estimate_replica_cost(replicas: int) -> int:
            """Estimate a round's duration, assuming a block read costs as much as one forest."""
            return math.ceil(blocks * replicas / cores) * (
                math.ceil(len(growths) / replicas) + 1
            )

        if 2 * blocks > cores:
            max_replicas = min(_MAX_TASK_WAVES * cores, max_tasks) // blocks
            replicas = min(
                range(1, max(max_replicas, 1) + 1), key=estimate_replica_cost
            )

        def estimate_spread_cost(spread: int) -> float:
            forest_cost = (
                math.ceil(block_proposers / spread) + _RESIDUAL_UPDATE_COST * proposers
            )
            return math.ceil(len(growths) * spread / replicas) * forest_cost

        spread = min(
            range(1, min(block_proposers, replicas) + 1), key=estimate_spread_cost
        )
        partitions = min(blocks * replicas, max_source_tasks(spark))
        return cls(blocks, replicas, spread, partitions, math.ceil(row_count / blocks))

    @property
    def rows_per_task(self) -> float:
        """The average number of rows a task processes per forest."""
        return self.blocks * self.block_rows * self.spread / self.partitions

    def house(self, team: Sequence[ForestBuilder]) -> None:
        """Assign each new forest to the least-loaded replica, largest workload first."""
        loads = np.zeros(self.copies)
        for builder in sorted(
            team, key=lambda b: (b.home is None, -b.run.settings.trees_per_round)
        ):
            if builder.home is None:
                builder.home = int(loads.argmin())
            replica_ids = (
                np.arange(builder.home, builder.home + self.spread) % self.copies
            )
            loads[replica_ids] += builder.run.settings.trees_per_round


def grow(
    rows: DataFrame,
    coding: RowEncoding,
    layout: Layout,
    growths: Iterable[ForestBuilder],
    judge: HoldoutEvaluator | None = None,
    at_once: int = MAX_PROPOSERS,
) -> Iterator[ForestBuilder]:
    """Train forests and yield each as it finishes. A pending forest replaces it the next round."""
    max_active = max(
        min(at_once, MAX_PROPOSERS, MAX_RESIDUALS_PER_BLOCK // layout.block_rows), 1
    )
    with cached(
        pack(rows, coding, layout.blocks, layout.copies, layout.partitions)
    ) as table:
        # This also materializes the cache; Spark does not know its partitioning until then.
        snapshots = Snapshots.of(table.filter(f"slot % {layout.copies} = 0"))
        pending, active, residuals_df, replayed = (
            map(snapshots.resume, growths),
            [],
            None,
            0,
        )
        while active := [*active, *islice(pending, max_active - len(active))]:
            layout.house(active)
            steps = [builder.step() for builder in active]
            replayed += sum(
                len(trees.shapes) for step in steps for trees in step.settled
            )
            should_checkpoint = (
                replayed * layout.rows_per_task >= ROWS_WORTH_A_CHECKPOINT
            )
            scan_df = _scan(
                table, residuals_df, coding, layout, steps, judge, should_checkpoint
            )
            if should_checkpoint:
                scan_df, replayed = checkpoint(scan_df), 0
                residuals_df = scan_df.filter("slot >= 0").repartitionById(
                    layout.partitions, "slot"
                )
                for builder in active:
                    builder.unstored = []
            _advance(
                active,
                _sum_partials(scan_df.filter("slot < 0").drop("slot"), layout, steps),
            )
            snapshots.update(active)
            yield from (builder for builder in active if builder.is_finished)
            active = [builder for builder in active if not builder.is_finished]


def _scan(
    table: DataFrame,
    stored: DataFrame | None,
    coding: RowEncoding,
    layout: Layout,
    steps: Sequence[BoostingStep],
    judge: HoldoutEvaluator | None,
    stores: bool,
) -> DataFrame:
    """Run the steps on each block, returning partial sums (``slot`` -1) and any new residuals.

    A step's totals are keyed by its index in ``steps``. Its proposals use higher keys that equal
    that index modulo ``len(steps)``.
    """
    replicas, spread = layout.copies, layout.spread

    def run_steps(
        slot: int, rows: pa.Table, residuals: dict
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        block = coding.block(slot // replicas, rows, residuals)
        for key, step in enumerate(steps):
            replica_offset = (slot - step.home) % replicas
            if replica_offset >= spread:
                continue
            result = BlockStep(step, block)
            if stores:
                yield slot, partial_sum(
                    step.forest, downcast_integers(result.residuals)
                )
            if replica_offset == 0:
                should_eval = judge and not (step.wanted or len(step.proposed))
                # Single-precision partials sum exactly in double precision, in any order.
                error = np.array(
                    result.held_out_error(judge) if should_eval else [], np.float32
                )
                yield -1, partial_sum(
                    key, downcast_integers(result.by_leaf), result.watched_errors, error
                )
            if proposals := dict(result.proposals(slice(replica_offset, None, spread))):
                shapes = concat_shapes(
                    [shape[None] for shape in proposals.values()]
                ).view(np.int64)
                proposal_key = key + len(steps) * (1 + min(proposals))
                yield -1, partial_sum(proposal_key, np.array(list(proposals)), shapes)

    def process_slot(
        key: tuple, rows: pa.Table, residual_table: pa.Table | None
    ) -> pa.Table:
        records = residual_table.to_pylist() if residual_table else []
        residuals = {
            rec["key"]: np.frombuffer(rec["cells"], rec["dtype"]) for rec in records
        }
        slots, batches = [], [partial_sum(0)]
        for slot, batch in run_steps(key[0].as_py(), rows, residuals):
            slots += [slot] * len(batch)
            batches.append(batch)
        combined = pa.Table.from_batches(batches).combine_chunks()
        return combined.append_column("slot", pa.array(slots, pa.int32()))

    by_slot = table.drop("block").groupBy("slot")
    schema = f"{PARTIAL_SCHEMA}, slot int"
    if stored is None:
        return by_slot.applyInArrow(
            lambda key, rows: process_slot(key, rows, None), schema
        )
    return by_slot.cogroup(stored.groupBy("slot")).applyInArrow(process_slot, schema)


def _sum_partials(
    partials: DataFrame, layout: Layout, steps: Sequence[BoostingStep]
) -> dict[int, tuple]:
    """Sum the partial arrays by key across all blocks."""
    source_tasks = min(layout.blocks, layout.partitions)
    sizes = [2 * step.proposed.size * layout.blocks // source_tasks for step in steps]
    return dict(
        sum_and_finalize(
            partials, source_tasks, sizes, lambda key, *arrays: (key, arrays)
        )
    )


def _advance(team: Sequence[ForestBuilder], pooled: dict[int, tuple]) -> None:
    """Prune all forests' proposed trees in one batch, and update each builder with its results."""
    leaf_totals, validation_errors, holdout_totals = zip(
        *map(pooled.pop, range(len(team)))
    )
    proposals = [{} for _ in team]
    for key, (indices, splits) in pooled.items():
        shapes = splits.view(SPLIT).reshape(
            len(indices), 1, len(splits) // len(indices)
        )
        proposals[key % len(team)].update(zip(indices, shapes))

    counts = [len(builder.proposed) for builder in team]
    limits = np.repeat(
        [Limits.of(b.run.settings, b.run.unit) for b in team], counts, axis=0
    )
    totals = np.hstack([flat.reshape(2, len(flat) // 2) for flat in leaf_totals])
    pruned = prune_trees(
        concat_shapes([b.proposed for b in team]), totals, Limits(*limits.T[..., None])
    )
    trees_by_forest = map(
        PrunedTrees, *(np.split(part, np.cumsum(counts)) for part in pruned)
    )
    for builder, trees, errors, new_shapes, holdout in zip(
        team, trees_by_forest, validation_errors, proposals, holdout_totals
    ):
        builder.advance(
            errors, trees, concat_shapes([new_shapes[i] for i in sorted(new_shapes)])
        )
        if len(holdout):
            builder.held_out_error = (
                float(holdout[0] / holdout[1]) if holdout[1] else math.nan
            )
