"""Bin-packs document pieces into training sequences using best-fit decreasing and a swap-based local search."""

from __future__ import annotations

import bisect
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from labelmill.llm import tokens
from labelmill.llm.batches import Batches, map_batches, lengths_to_offsets
from labelmill.operators.partitioning import get_shuffle_partitions

# Number of pieces a task packs at a time. Each task wastes about half a sequence in total.
PIECES_PER_POOL = 8192

_PLACEMENT_COLUMNS = ("sequence_id", "offset")
_SEQUENCE_BITS_PER_TASK = 33


def pack_texts(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Run ``tokenize_into_pieces`` then ``pack_pieces``, shuffling token ids in the smallest dtype that fits them."""
    id_type = tokens.smallest_token_dtype(tokenizer_file, end_id)
    pieces = tokens.tokenize_into_pieces(
        docs, tokenizer_file, capacity, end_id, id_type
    )
    widen_ids = partial(tokens.widened, id_type=id_type)
    return pack_pieces(
        pieces, capacity, tokens.estimate_piece_count(docs, capacity), finish=widen_ids
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    expected_pieces: int | None = None,
    finish: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda batch: batch,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (``doc_id``, ``piece``, ``length``, and any other columns).

    The pieces in a sequence are contiguous from offset 0 and total at most ``capacity`` tokens. Pieces are partitioned
    round-robin, so every task gets the same length distribution and there is no key skew. ``expected_pieces`` is only
    used to size that shuffle; pass it if counting ``pieces`` would compute them twice. ``finish`` can post-process
    the values in each packed batch, which avoids a second pass through Python.

    Every row is packed exactly once, including duplicates and rows with a null id. Existing ``sequence_id`` and
    ``offset`` columns are replaced. Lengths must be between 1 and ``capacity``. Empty input returns no rows.
    """
    pieces = pieces.drop(*_PLACEMENT_COLUMNS)
    n_pieces = pieces.count() if expected_pieces is None else expected_pieces
    n_partitions = min(n_pieces // PIECES_PER_POOL + 1, get_shuffle_partitions(pieces))
    # Randomise the order to spread duplicates across pools; sorting first keeps task retries deterministic.
    shuffled = (
        pieces.repartition(n_partitions)
        .sortWithinPartitions("doc_id", "piece", "length")
        .sortWithinPartitions(F.rand(0))
    )
    output_schema = StructType(
        [
            *pieces.schema,
            *(StructField(name, LongType()) for name in _PLACEMENT_COLUMNS),
        ]
    )
    return map_batches(
        shuffled,
        lambda batches: map(finish, _pack_partition(batches, capacity)),
        output_schema,
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id``, with ``length``, ``token_ids``, ``doc_ids`` and ``offsets``.

    ``packed`` is the output of ``pack_pieces``, so each group is at most one sequence long. Null ids are preserved
    in ``doc_ids``, and a duplicated document is listed once for each time it was packed. Other columns are ignored
    regardless of name. Empty input returns no rows.
    """
    members = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    ).alias("members")
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), members)
        .select(
            "sequence_id",
            "length",
            F.aggregate(
                "members.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("token_ids"),
            F.col("members.doc_id").alias("doc_ids"),
            F.col("members.offset").alias("offsets"),
        )
    )


def pack(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Pack pieces into bins of at most ``capacity``, returning each bin as a list of indices into ``lengths``."""
    if ((lengths < 1) | (lengths > capacity)).any():
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    return refine_packing(best_fit_decreasing(lengths, capacity), lengths, capacity)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Assign each piece, longest first, to the bin where it leaves the least free space."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    order = np.argsort(-lengths, kind="stable")
    for piece, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        best_fit = bisect.bisect_left(open_bins, (length, 0))
        free_space, bin_id = (
            open_bins.pop(best_fit)
            if best_fit < len(open_bins)
            else (capacity, len(bins))
        )
        if bin_id == len(bins):
            bins.append([])
        bins[bin_id].append(piece)
        if free_space > length:
            bisect.insort(open_bins, (free_space - length, bin_id))
    return bins


def refine_packing(
    bins: list[list[int]], lengths: np.ndarray, capacity: int
) -> list[list[int]]:
    """Exchange pieces between underfilled bins while doing so increases the sum of squared bin loads.

    Each exchange moves one piece into a bin and up to two pieces out in return. The squared objective favours
    filling nearly full bins, which gradually empties lightly loaded ones. The search also stops once the total
    free space is less than one bin, since the bin count is then optimal.
    """
    bin_ids = np.empty(len(lengths), np.int64)
    for bin_id, members in enumerate(bins):
        bin_ids[members] = bin_id
    loads = np.bincount(bin_ids, lengths).astype(np.int64)
    min_bins = -(-lengths.sum() // capacity)

    improved = True
    while improved and np.count_nonzero(loads) > min_bins:
        improved = False
        for target_bin in np.argsort(-loads, kind="stable"):
            if 0 < loads[target_bin] < capacity and (
                exchange := _find_best_exchange(
                    target_bin, bin_ids, loads, lengths, capacity
                )
            ):
                incoming, outgoing = exchange
                source_bin = bin_ids[incoming]
                load_delta = lengths[incoming] - lengths[outgoing].sum()
                bin_ids[incoming], bin_ids[outgoing] = target_bin, source_bin
                loads[[target_bin, source_bin]] += load_delta, -load_delta
                improved = True

    order = np.argsort(bin_ids, kind="stable")
    return [
        members.tolist()
        for members in np.split(order, np.flatnonzero(np.diff(bin_ids[order])) + 1)
    ]


def _find_best_exchange(
    target_bin: int,
    bin_ids: np.ndarray,
    loads: np.ndarray,
    lengths: np.ndarray,
    capacity: int,
) -> tuple[int, list[int]] | None:
    """Return the best (incoming piece, outgoing pieces) for ``target_bin``, or None if no exchange is an improvement."""
    outgoing_by_total = _exchange_candidates(
        np.flatnonzero(bin_ids == target_bin), lengths
    )
    totals = np.array(sorted(outgoing_by_total))
    candidates = np.flatnonzero((loads[bin_ids] < capacity) & (bin_ids != target_bin))
    if not len(candidates):
        return None
    candidate_lengths = lengths[candidates]
    source_loads = loads[bin_ids[candidates]]
    # The gain is convex in the number of tokens moved, so for each candidate only the smallest and largest
    # outgoing totals that overflow neither bin can be optimal.
    min_index = np.searchsorted(
        totals, candidate_lengths - (capacity - loads[target_bin])
    )
    max_index = (
        np.searchsorted(
            totals, candidate_lengths + (capacity - source_loads), side="right"
        )
        - 1
    )
    outgoing_totals = totals[np.stack([np.minimum(min_index, max_index), max_index])]
    load_delta = candidate_lengths - outgoing_totals
    gain = np.where(
        min_index <= max_index,
        load_delta * (loads[target_bin] - source_loads + load_delta),
        0,
    )
    best = np.unravel_index(gain.argmax(), gain.shape)
    return (
        (candidates[best[1]], outgoing_by_total[outgoing_totals[best]])
        if gain[best] > 0
        else None
    )


def _exchange_candidates(
    members: np.ndarray, lengths: np.ndarray
) -> dict[int, list[int]]:
    """Map each total length reachable with up to two of a bin's pieces to one subset with that total."""
    piece_by_length: dict[int, int] = {}
    subset_by_total: dict[int, list[int]] = {0: []}
    for piece, length in zip(members.tolist(), lengths[members].tolist(), strict=True):
        for other_length, other_piece in piece_by_length.items():
            subset_by_total.setdefault(length + other_length, [piece, other_piece])
        piece_by_length[length], subset_by_total[length] = piece, [piece]
    return subset_by_total


def _pack_partition(batches: Batches, capacity: int) -> Batches:
    """Pack a partition one pool at a time, carrying pieces from the least-filled bins over to the next pool."""
    next_sequence_id = TaskContext.get().partitionId() << _SEQUENCE_BITS_PER_TASK
    carryover = []
    for new_pieces, is_last in _iter_pools(batches):
        pool = pa.concat_tables([*carryover, new_pieces])
        lengths = pool["length"].to_numpy().astype(np.int64)
        sequence_ids, offsets = np.full((2, len(pool)), -1)
        carryover_budget = 0 if is_last else PIECES_PER_POOL // 2
        for members in sorted(
            pack(lengths, capacity), key=lambda members: lengths[members].sum()
        ):
            bounds = lengths_to_offsets(lengths[members])
            if bounds[-1] < capacity and len(members) <= carryover_budget:
                carryover_budget -= len(members)
            else:
                sequence_ids[members], offsets[members] = next_sequence_id, bounds[:-1]
                next_sequence_id += 1
        carryover = [pool.filter(sequence_ids < 0)]
        packed = pool.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )
        yield from (
            batch.filter(batch["sequence_id"].to_numpy() >= 0)
            for batch in packed.to_batches()
        )


def _iter_pools(batches: Batches) -> Iterator[tuple[pa.Table, bool]]:
    """Yield ``(table, is_last)`` pairs, with at most ``PIECES_PER_POOL`` rows per table."""
    buffer = None
    for batch in batches:
        buffer = (
            pa.table(batch)
            if buffer is None
            else pa.concat_tables([buffer, pa.table(batch)])
        )
        while len(buffer) > PIECES_PER_POOL:
            yield buffer[:PIECES_PER_POOL], False
            buffer = buffer[PIECES_PER_POOL:]
    if buffer:
        yield buffer, True
