"""Build the capture history of every URL in a set of WARC archives with an external merge sort.

Tasks read the archives and materialize their captures as sorted runs of CDXJ-style index lines: URL
key, timestamp and a JSON object. Sampled splitters define range partitions of equal size, so even a
single URL's history can span many tasks. Each partition is a k-way merge of its slice of every run,
using a loser tree that holds one block per run in memory at a time.
"""

import json
import math
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gablecast.llm.warc import read_archive
from gablecast.workspace import materialize

RUN_LINES = 100_000
BLOCK_LINES = 256
PART_LINES = 2_000_000
SAMPLES_PER_PART = 64
ENTRY_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string, path string, offset long, length long"
)

_BLOCK_SCHEMA = "part int, after string, lines array<string>, is_last boolean"
_SPLITTER_CHARS = 256
_URL = re.compile(r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#]*)([^?#]*)\??([^#]*)")


def url_key(url: str) -> str:
    """Canonicalize a URL into a SURT-style key that groups equivalent URLs and sorts by site.

    The key is lowercased, with host labels reversed and query parameters sorted. The scheme, user
    info, ``www`` prefix, default port, trailing slash and fragment are removed.
    """
    host, path, query = _URL.match(url.lower()).groups()
    hostname, port = re.fullmatch(r"(?:www\d*\.)?(.*?)(:\d+)?", host, re.DOTALL).groups(
        ""
    )
    host_key = ",".join(reversed(hostname.split("."))) + (
        "" if port in (":80", ":443") else port
    )
    sorted_query = f"?{'&'.join(sorted(query.split('&')))}" if query else ""
    key = f"{host_key}){path.rstrip('/') or '/'}{sorted_query}"
    return re.sub(r"[\x00-\x20]", lambda match: quote(match[0]), key)


def capture_histories(archives: DataFrame, run_lines: int = RUN_LINES) -> DataFrame:
    """Index the archives listed in the ``path`` column, returning one row per capture.

    Each row has ``url_key``, ``timestamp`` and the index entry fields. Ordering by ``part`` and
    ``position`` sorts the rows by URL key and timestamp. Captures that tie on both are all kept and
    ordered by their serialized entries. Empty input returns no rows.
    """
    runs = materialize(_format_index_line(archives, run_lines), "capture-runs")
    splitters = _sample_splitters(runs)

    def split_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in chain.from_iterable(batch["lines"] for batch in batches):
            part, after, lines, is_last = zip(
                *_split_into_blocks(run.as_py(), splitters)
            )
            columns = [
                pa.array(part, pa.int32()),
                list(after),
                list(lines),
                list(is_last),
            ]
            yield pa.record_batch(columns, ["part", "after", "lines", "is_last"])

    def merge_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            block.as_py() for batch in batches for block in batch.to_struct_array()
        )
        for part, part_blocks in groupby(blocks, itemgetter("part")):
            merged = enumerate(merge_runs(_create_run_cursors(part_blocks)))
            while rows := list(islice(merged, 10_000)):
                positions, lines = map(list, zip(*rows))
                yield pa.record_batch(
                    dict(part=[part] * len(rows), position=positions, line=lines)
                )

    fields = F.split("line", " ", 3)
    return (
        runs.select("lines")
        .mapInArrow(split_runs, _BLOCK_SCHEMA)
        .repartitionById(len(splitters) + 1, "part")
        .sortWithinPartitions("part", "after")
        .mapInArrow(merge_blocks, "part long, position long, line string")
        .withColumn("entry", F.from_json(fields[2], ENTRY_SCHEMA))
        .withColumns({"url_key": fields[0], "timestamp": fields[1]})
        .select("part", "position", "url_key", "timestamp", "entry.*")
    )


def merge_runs(runs: Sequence[Iterator[str]]) -> Iterator[str]:
    """Merge ascending runs with a loser tree, using one comparison per line per tree level.

    Run ``i`` is leaf ``k + i`` of a binary tree. Each internal node stores the loser of its
    comparison, so emitting a line only requires replaying the path from its run to the root.
    """
    num_runs = len(runs)
    heads = [next(run, None) for run in runs]

    def precedes(i: int, j: int) -> bool:
        return heads[j] is None or (heads[i] is not None and heads[i] < heads[j])

    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        left, right = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )
    winner = winners[1] if runs else None
    while runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner], node = next(runs[winner], None), num_runs + winner
        while node := node // 2:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]


def _index_line(capture: dict) -> str:
    timestamp = re.sub(r"\D", "", capture["date"])[:14]
    entry = {
        name: value
        for name, value in capture.items()
        if name not in ("date", "payload")
    }
    return f"{url_key(capture['url'])} {timestamp} {json.dumps(entry)}"


def _format_index_line(archives: DataFrame, run_lines: int) -> DataFrame:
    def build_sorted_runs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        paths = chain.from_iterable(batch["path"].to_pylist() for batch in batches)
        lines = map(_index_line, chain.from_iterable(map(read_archive, paths)))
        while run := sorted(islice(lines, run_lines)):
            yield pa.record_batch({"lines": [run], "line_count": [len(run)]})

    paths = archives.select("path").dropna().distinct()
    partitioned_paths = paths.repartition(max(archives.count(), 1))
    return partitioned_paths.mapInArrow(
        build_sorted_runs, "lines array<string>, line_count long"
    )


def _sample_splitters(runs: DataFrame) -> list[str]:
    """Estimate range partition boundaries by sampling ``SAMPLES_PER_PART`` lines per partition."""
    total = runs.agg(F.sum("line_count")).first()[0] or 0
    num_parts = max(
        math.ceil(total / PART_LINES), runs.sparkSession.sparkContext.defaultParallelism
    )
    modulus = max(total // (num_parts * SAMPLES_PER_PART), 1)
    sample_df = runs.select(F.explode("lines").alias("line")).filter(
        F.xxhash64("line") % modulus == 0
    )
    sample = sorted(
        sample_df.select(F.left("line", F.lit(_SPLITTER_CHARS)))
        .toArrow()[0]
        .to_pylist()
    )
    return sorted(
        {sample[i * len(sample) // num_parts] for i in range(1, num_parts) if sample}
    )


def _split_into_blocks(
    run: list[str], splitters: list[str]
) -> Iterator[tuple[int, str, list[str], bool]]:
    """Split a run into ``_BLOCK_SCHEMA`` rows.

    ``after`` is the line preceding the block in the same run and partition, or empty if none.
    """
    for part, part_lines in groupby(run, lambda line: bisect_right(splitters, line)):
        lines = list(part_lines)
        for start in range(0, len(lines), BLOCK_LINES):
            end = start + BLOCK_LINES
            yield part, lines[start - 1] if start else "", lines[start:end], end >= len(
                lines
            )


def _create_run_cursors(blocks: Iterator[dict]) -> list[Iterator[str]]:
    """Create one line iterator per run over a shared stream of blocks sorted by ``after``.

    The stream starts with the first block of every run. A run needs its next block exactly when the
    last line of its current block has been merged, so the remaining blocks arrive in the order they
    are needed.
    """
    first_blocks, remaining_blocks = [], blocks
    for block in blocks:
        if block["after"]:
            remaining_blocks = chain([block], blocks)
            break
        first_blocks.append(block)

    def iter_lines(block: dict) -> Iterator[str]:
        yield from block["lines"]
        while not block["is_last"]:
            block = next(remaining_blocks)
            yield from block["lines"]

    return list(map(iter_lines, first_blocks))
