"""Product quantization to one byte per subvector, trained in exact integer arithmetic.

Each subvector (part) is encoded as the nearest centroid (entry) in its subspace's codebook. The
search uses LAESA: distances from each subvector to a few fixed pivots are computed once and stored.
In every iteration, these and the centroid-to-pivot distances give a triangle-inequality lower bound
on each subvector-to-centroid distance. Centroids are evaluated in order of their lower bounds until
all remaining candidates can be pruned.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gablecast.functions.numeric import constant
from gablecast.llm.batches import flatten, split
from gablecast.operators.array_sums import (
    PARTIAL_SCHEMA,
    sum_and_finalize,
    max_source_tasks,
    partial_sum,
)
from gablecast.workspace import materialize, spread

# Fixed-point scale: a component x is stored as the integer floor(SCALE * x).
SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
PIVOTS = 5

# Pivot distances are stored as float32, so lower bounds are relaxed by this fraction of them.
_ROUNDING_TOLERANCE = 2**-20
_ROWS_PER_BATCH = 2048


class Nearest(NamedTuple):
    """Nearest centroid index, squared distance and number of centroids evaluated, per subvector."""

    entries: np.ndarray
    errors: np.ndarray
    evaluations: np.ndarray


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return Euclidean distances from points (..., dim) to pivots (..., num_pivots, dim)."""
    diffs = points[..., None, :].astype(np.int64) - pivots
    return np.sqrt(np.einsum("...i,...i", diffs, diffs)).astype(np.float32)


def nearest_entries(
    parts: np.ndarray, to_pivots: np.ndarray, codebook: np.ndarray, pivots: np.ndarray
) -> Nearest:
    """Find the nearest centroid for each subvector, breaking ties by lowest index."""
    centroid_to_pivots = pivot_distances(codebook, pivots)
    lower_bounds = np.zeros((len(parts), len(codebook)), np.float32)
    for subvector_dists, centroid_dists in zip(
        to_pivots.T, centroid_to_pivots.T.copy()
    ):
        diffs = subvector_dists[:, None] - centroid_dists
        np.maximum(lower_bounds, np.abs(diffs, out=diffs), out=lower_bounds)
    tolerance = _ROUNDING_TOLERANCE * (to_pivots.max(axis=1) + centroid_to_pivots.max())

    best = Nearest(*np.zeros((3, len(parts)), np.int64))
    best.errors[:] = np.iinfo(np.int64).max
    active = np.arange(len(parts))
    candidates = lower_bounds.argmin(axis=1)
    while len(active):
        diffs = parts[active] - codebook[candidates]
        errors = np.einsum("ij,ij->i", diffs, diffs)
        min_errors = best.errors[active]
        better = (errors < min_errors) | (
            (errors == min_errors) & (candidates < best.entries[active])
        )
        best.entries[active[better]], best.errors[active[better]] = (
            candidates[better],
            errors[better],
        )
        best.evaluations[active] += 1
        lower_bounds[active, candidates] = np.inf
        candidates = lower_bounds[active].argmin(axis=1)
        search_radius = np.sqrt(best.errors[active]) + tolerance[active]
        in_radius = lower_bounds[active, candidates] <= search_radius
        active = active[in_radius]
        candidates = candidates[in_radius]
    return best


def select_pivots(entries: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, starting at the centroid farthest from the mean."""
    selected = [int(np.square(entries - entries.mean(axis=0)).sum(axis=1).argmax())]
    while len(selected) < num_pivots:
        selected.append(
            int(pivot_distances(entries, entries[selected]).min(axis=1).argmax())
        )
    return entries[selected]


@dataclass(frozen=True)
class VectorCodes:
    """Trained ``codebooks``, indexed by (subspace, centroid, dimension), and the vectors' ``codes``.

    Each row of ``codes`` has ``vec_id``, a ``code`` with one byte per subvector, the total squared
    quantization ``error``, and the number of exact distance ``evaluations`` in its final assignment.
    """

    codebooks: np.ndarray
    codes: DataFrame

    @classmethod
    def of(
        cls,
        vectors: DataFrame,
        keep: Sequence[str] = (),
        parts: int = PARTS,
        entries: int = ENTRIES,
        rounds: int = ROUNDS,
    ) -> "VectorCodes":
        """Train on and encode all (``vec_id``, ``embedding``) rows, retaining the ``keep`` columns.

        Codebooks are initialized from the vectors with the lowest ids (nulls last, ties broken by
        embedding), so there are never more centroids than vectors. Each k-means iteration updates
        every centroid to the floored mean of its subvectors. Assignment ties go to the lowest index.

        Vectors that are null or have a null or non-finite component are dropped. Rows are not
        deduplicated. The dimension is the most common length among the initial vectors, zero-padded
        to give equal-sized subvectors; vectors of other lengths are excluded from training and get
        null outputs. Components large enough to overflow the squared error are rejected. Empty
        input produces no codes, and other columns are ignored.
        """
        if not 1 <= entries <= 256:
            raise ValueError(f"a byte cannot tell {entries} entries apart")
        is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
        passthrough = F.struct("vec_id", *keep).alias("row")
        valid_df = vectors.filter(is_finite).select(passthrough, "embedding")
        initial_vectors = _first_vectors(valid_df, entries)
        dim = initial_vectors.shape[1]
        codebooks = _to_integer_subvectors(initial_vectors, parts).swapaxes(0, 1)
        pivots = np.array([select_pivots(codebook, PIVOTS) for codebook in codebooks])
        prepared_df = materialize(
            _with_pivot_distances(valid_df, dim, pivots), "vector-parts"
        )
        train_df = prepared_df.filter("fits")
        for _ in range(rounds):
            codebooks = _update_codebooks(train_df, codebooks, pivots)
        wrong_dim_df = prepared_df.filter("NOT fits").select("row")
        codes = _encode_vectors(train_df, codebooks, pivots).unionByName(
            wrong_dim_df, allowMissingColumns=True
        )
        return cls(codebooks, codes.select("row.*", "code", "error", "evaluations"))

    def codebooks_sha256(self) -> str:
        """Return the SHA-256 of all centroid components, serialized as comma-separated decimals."""
        return sha256(
            ",".join(map(str, self.codebooks.ravel().tolist())).encode()
        ).hexdigest()

    def decoded(self, code: Column) -> Column:
        """Reconstruct a vector from its code, including padding."""
        codebooks = constant(
            (self.codebooks / SCALE).tolist(), "array<array<array<double>>>"
        )

        def lookup_centroid(codebook: Column, subspace: Column) -> Column:
            return codebook[
                F.conv(F.hex(F.substring(code, subspace + 1, 1)), 16, 10).cast("int")
            ]

        return F.flatten(F.transform(codebooks, lookup_centroid))


def _first_vectors(df: DataFrame, limit: int) -> np.ndarray:
    """Return the lowest-id vectors, all of one length, or one empty vector for empty input."""
    sort_cols = F.col("row.vec_id").asc_nulls_last(), "embedding"
    vectors = [
        row.embedding for row in df.orderBy(*sort_cols).limit(limit).collect()
    ] or [[]]
    (dim, _), *other_dims = Counter(map(len, vectors)).most_common()
    if other_dims:
        return _first_vectors(df.filter(F.size("embedding") == dim), limit)
    return np.array(vectors, float)


def _to_integer_subvectors(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Convert vectors to fixed-point subvectors, indexed by (row, subspace, dimension)."""
    num_vectors, dim = vectors.shape
    scaled = np.floor(SCALE * vectors.astype(float))
    sub_dim = math.ceil(dim / parts)
    if np.abs(scaled).max(initial=0) >= math.isqrt(2**61 // max(dim, 1)):
        raise ValueError("components are too large for exact squared distances")
    padded = np.pad(scaled.astype(np.int64), [(0, 0), (0, parts * sub_dim - dim)])
    return padded.reshape(num_vectors, parts, sub_dim)


def _with_pivot_distances(df: DataFrame, dim: int, pivots: np.ndarray) -> DataFrame:
    """Compute integer subvectors and pivot distances; ``fits`` flags vectors of length ``dim``."""

    def compute_distances(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            dim_matches = batch["fits"].to_numpy(zero_copy_only=False)
            values = batch["embedding"].filter(dim_matches).flatten().to_numpy()
            subvectors = _to_integer_subvectors(
                values.reshape(dim_matches.sum(), dim), len(pivots)
            ).astype(np.int32)
            columns = {"row": batch["row"], "fits": dim_matches}
            for name, array in ("parts", subvectors), (
                "to_pivots",
                pivot_distances(subvectors, pivots),
            ):
                offsets = np.append(0, dim_matches.cumsum()) * math.prod(
                    array.shape[1:]
                )
                columns[name] = split(array.ravel(), offsets).cast(pa.binary())
            yield pa.record_batch(columns)

    flagged_df = spread(df).withColumn("fits", F.size("embedding") == dim)
    schema = _schema_with_row(df, "fits boolean, parts binary, to_pivots binary")
    return flagged_df.mapInArrow(compute_distances, schema)


def _schema_with_row(df: DataFrame, columns_ddl: str) -> StructType:
    return StructType([df.schema["row"], *StructType.fromDDL(columns_ddl)])


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(i, _ROWS_PER_BATCH)
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        )


def _assign(
    batch: pa.RecordBatch, codebooks: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, Nearest]:
    """Return a batch's subvectors and their nearest centroids, indexed by (subspace, row)."""
    num_subspaces = len(codebooks)
    sub_dim = codebooks.shape[2]
    subvectors = (
        flatten(batch["parts"], "i4")[0]
        .reshape(len(batch), num_subspaces, sub_dim)
        .swapaxes(0, 1)
    )
    to_pivots = (
        flatten(batch["to_pivots"], "f4")[0]
        .reshape(len(batch), num_subspaces, -1)
        .swapaxes(0, 1)
    )
    assignments = map(nearest_entries, subvectors, to_pivots, codebooks, pivots)
    return subvectors, Nearest(*map(np.array, zip(*assignments)))


def _update_codebooks(
    df: DataFrame, codebooks: np.ndarray, pivots: np.ndarray
) -> np.ndarray:
    """Run one k-means iteration. Each task emits one partial aggregate; no vectors are shuffled."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(codebooks.shape, np.int64)
        counts = np.zeros(codebooks.shape[:2], np.int64)
        for batch in _slice_batches(batches):
            subvectors, nearest = _assign(batch, codebooks, pivots)
            for subspace, centroid_ids in enumerate(nearest.entries):
                counts[subspace] += np.bincount(centroid_ids, minlength=counts.shape[1])
                for i, components in enumerate(subvectors[subspace].T):
                    np.add.at(
                        sums[subspace, :, i], centroid_ids, components.astype(np.int64)
                    )
        yield partial_sum(0, sums, counts)

    def update_centroids(_: int, sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
        counts = counts.reshape(*codebooks.shape[:2], 1)
        return np.where(
            counts > 0, sums.reshape(codebooks.shape) // counts.clip(1), codebooks
        )

    num_tasks = max_source_tasks(df.sparkSession)
    input_df = df.select("parts", "to_pivots").coalesce(num_tasks)
    updated = sum_and_finalize(
        input_df.mapInArrow(sum_partition, PARTIAL_SCHEMA),
        num_tasks,
        [codebooks.size],
        update_centroids,
    )
    return updated[0] if updated else codebooks


def _encode_vectors(
    df: DataFrame, codebooks: np.ndarray, pivots: np.ndarray
) -> DataFrame:
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            _, nearest = _assign(batch, codebooks, pivots)
            offsets = np.arange(len(batch) + 1) * len(codebooks)
            codes = split(nearest.entries.T.astype(np.uint8).ravel(), offsets)
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "error": nearest.errors.sum(axis=0),
                    "evaluations": nearest.evaluations.sum(axis=0),
                    "code": codes.cast(pa.binary()),
                }
            )

    return df.mapInArrow(
        encode, _schema_with_row(df, "error long, evaluations long, code binary")
    )
