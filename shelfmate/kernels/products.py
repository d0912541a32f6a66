"""Multiplication of two packed sparse matrix blocks, in cache-sized chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Matches per chunk, left rows whose top-k lists are trimmed together, and right rows that share one score bound.
_CHUNK_SIZE = 1 << 17
_SECTION_ROWS = 1024
_GROUP_SIZE = 32

# Per-tile limits on the long (high-frequency) columns handled separately and on the groups with precomputed bounds.
_LONG_COLUMNS = 256
_MASK_GROUPS = 256

# The prefix filter skips at most this many columns per row, which bounds the lookups per pair.
_MAX_SKIPPED = 500


@dataclass(frozen=True)
class PairFilter:
    """Selects the pairs that a task emits: each row's top ``k`` among those that score at least ``lowest``.

    Attributes:
        score: Vectorised scoring function of (dot, left norm, right norm). NaN drops the pair.
        decimals: Precision at which scores are ranked. Ties are broken by the smaller right row id.
        keeps_zero: Whether to keep pairs whose products sum to zero. If false, the maximum of ``score`` over any
            ranges of dot and right norm must lie at their endpoints.
        ceiling: Upper bound on the score a row can reach through cells of a given mass, as a function of
            (mass, norm). Enables prefix filtering: rows skip their highest-``heft`` columns as long as those alone
            cannot reach ``lowest``, and look them up only for candidate pairs.
        gain: Upper bound on what skipped cells add to a dot product, given their mass and the other row's mass in
            all columns with a positive ``heft``. The score must increase with the dot product.
        counts: Whether every weight is 1, so that long columns can be stored as bitmasks.
        term: A shared column's contribution to the dot product, given the two weights. Defaults to their product.
        takes_largest: Whether to aggregate the terms with max instead of sum. Requires ``keeps_zero``.
    """

    score: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    k: int | None
    decimals: int | None
    lowest: float = -np.inf
    keeps_zero: bool = False
    ceiling: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None
    gain: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None
    counts: bool = False
    term: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None
    takes_largest: bool = False

    @property
    def sets_long_columns_apart(self) -> bool:
        return not (self.ceiling or self.keeps_zero or self.term)

    def loss(self, scores: np.ndarray) -> np.ndarray:
        return (
            -scores
            if self.decimals is None
            else -np.rint(scores * 10.0**self.decimals + 1e-6)
        )


def pack(
    batches: Iterator[pa.RecordBatch], screen: PairFilter
) -> Iterator[pa.RecordBatch]:
    """Serialise a partition of cells into one row (number, block, rows), dictionary-encoding ids in sorted order."""
    if not (batches := [batch for batch in batches if len(batch)]):
        return
    cells = pa.Table.from_batches(batches)
    (ids, rows), (keys, columns) = _dictionary_encode(
        cells["row_id"]
    ), _dictionary_encode(cells["col_id"])
    order = np.argsort(rows * len(keys) + columns)
    values = {name: cells[name].to_numpy()[order] for name in cells.column_names[3:]}
    rows, columns, starts = (
        rows[order],
        columns[order].astype(np.int32),
        _group_offsets(rows, len(ids)),
    )
    norms = (
        values["norm"][starts[:-1]]
        if "norm" in values
        else np.diff(starts).astype(float)
    )
    arrays = {
        "ids": ids,
        "keys": keys,
        "starts": starts,
        "columns": columns,
        "norms": norms,
    }
    optional_fields = (
        name for name in ("weight", "copies", "is_known") if name in values
    )
    arrays |= {
        name: values[name] for name in optional_fields if (values[name] != 1).any()
    }
    indexed_cells = np.arange(len(rows))
    if screen.ceiling:
        arrays |= _compute_prefix_filter(rows, starts, values, screen)
        indexed_cells = np.flatnonzero(~arrays["skips"])
    postings = (
        np.sort(columns[indexed_cells].astype(np.int64) << 32 | indexed_cells)
        & 0xFFFFFFFF
    )
    arrays |= {
        "postings": postings.astype(np.int32),
        "offsets": _group_offsets(columns[indexed_cells], len(keys)),
    }
    packed = pa.record_batch(
        {name: _wrap_in_list_array(array) for name, array in arrays.items()}
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, packed.schema) as writer:
        writer.write(packed)
    block_id = cells["number"].chunk(0)[:1]
    yield pa.record_batch(
        {
            "number": block_id,
            "block": [sink.getvalue().to_pybytes()],
            "rows": [len(ids)],
        }
    )


def multiply(
    batches: Iterator[pa.RecordBatch], screen: PairFilter
) -> Iterator[pa.RecordBatch]:
    """Yield the pairs that pass ``screen``, given rows of (right block id, right block, left block id, left block)."""
    top_k_lists = {}
    right_metadata = {}
    tile_cls = _MaskedTile if screen.counts else _Tile
    for batch in batches:
        for right_id, right, left_id, left in zip(*batch.columns):
            right_id = right_id.as_py()
            left_id = left_id.as_py()
            right = _SparseBlock(right)
            left = _SparseBlock(left)
            right_metadata[right_id] = right.names()
            if left_id not in top_k_lists:
                top_k_lists[left_id] = _TopKLists(left, screen)
            with np.errstate(all="ignore"):
                for rows, right_rows, dot, shared in tile_cls(left, right, screen).sums(
                    top_k_lists[left_id].bar
                ):
                    scores = screen.score(
                        dot, left.norms[rows], right.norms[right_rows]
                    )
                    top_k_lists[left_id].offer(
                        rows, right_rows + (right_id << 32), dot, shared, scores
                    )
                    if not screen.k:
                        yield from _drain_top_k_lists(
                            [top_k_lists[left_id]], {right_id: right_metadata[right_id]}
                        )
    if top_k_lists:
        yield from _drain_top_k_lists(top_k_lists.values(), right_metadata)


def rank(
    batches: Iterator[pa.RecordBatch], screen: PairFilter, include_self: bool
) -> Iterator[pa.RecordBatch]:
    """Run :func:`multiply` and add each pair's ``rank`` within its left row. The task must read all right blocks."""
    for pairs in multiply(batches, screen):
        if not include_self:
            pairs = pairs.filter(pc.not_equal(pairs["row_id_a"], pairs["row_id_b"]))
        lengths = pc.value_counts(pairs["row_id_a"]).field("counts").to_numpy()
        yield pairs.append_column(
            "rank", pa.array(_concat_ranges(np.ones_like(lengths), lengths), pa.int32())
        )


def count_partners(
    batches: Iterator[pa.RecordBatch], screen: PairFilter
) -> Iterator[pa.RecordBatch]:
    """Run :func:`multiply` and collect each batch's right row ids by left row and number of shared columns."""
    for pairs in multiply(batches, screen):
        groups = (
            pa.table(pairs)
            .group_by(["row_id_a", "shared"], use_threads=False)
            .aggregate([("row_id_b", "list")])
        )
        yield from groups.rename_columns(["row_id", "shared", "partners"]).to_batches()


def multiply_asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute only requested product entries: a left cell with ``is_known`` false names a right row as its column."""
    for batch in batches:
        for _, right, _, left in zip(*batch.columns):
            left = _SparseBlock(left)
            right = _SparseBlock(right)
            if left.is_known is not None and left.is_known.any():
                yield from _sum_requested_pairs(left, right)


def _sum_requested_pairs(
    left: _SparseBlock, right: _SparseBlock
) -> Iterator[pa.RecordBatch]:
    known = np.flatnonzero(left.is_known)
    columns = right.columns_in(left)
    addresses, inverse, counts = np.unique(
        left.addresses[known], return_inverse=True, return_counts=True
    )
    weights = np.bincount(inverse, np.ones(len(known)) * _at(left.weight, known))
    right_rows = (
        pc.index_in(left.keys, right.ids).fill_null(-1).to_numpy()[left.columns]
    )
    requested = np.flatnonzero(~left.is_known & (right_rows >= 0))
    rows = left.rows[requested].astype(np.int64)
    right_rows = right_rows[requested]
    lengths = np.diff(right.starts)[right_rows].astype(np.int64)
    for start, end in pairwise(_split_by_cost(lengths, _CHUNK_SIZE)):
        pairs = np.repeat(np.arange(end - start), lengths[start:end])
        right_cells = _concat_ranges(
            right.starts[right_rows[start:end]], lengths[start:end]
        )
        lookup_keys = rows[pairs + start] << 32 | columns[right_cells]
        left_cells = np.searchsorted(addresses, lookup_keys)
        is_match = addresses.take(left_cells, mode="clip") == lookup_keys
        (matched, pairs), left_cells = (
            np.unique(pairs[is_match] + start, return_inverse=True),
            left_cells[is_match],
        )
        if len(matched):
            right_weights = _at(right.weight, right_cells[is_match])
            dot, mass = (
                np.bincount(pairs, values[left_cells] * right_weights)
                for values in (weights, counts)
            )
            shared = np.bincount(pairs, counts[left_cells]).astype(np.int64)
            arrays = [
                left.ids.take(rows[matched]),
                right.ids.take(right_rows[matched]),
                dot,
                mass,
                shared,
            ]
            yield pa.record_batch(
                arrays, ["row_id_a", "row_id_b", "dot", "mass", "shared"]
            )


def _drain_top_k_lists(
    lists: Iterable[_TopKLists], right_metadata: dict[int, tuple[pa.Array, np.ndarray]]
) -> Iterator[pa.RecordBatch]:
    """Drain the top-k lists into batches. ``right_metadata`` maps each right block id to its row ids and norms."""
    block_ids = sorted(right_metadata)
    ids, norms = zip(*(right_metadata[block_id] for block_id in block_ids))
    block_offsets = np.cumsum([0, *map(len, ids)])
    ids, norms = (
        (pa.concat_arrays(ids), np.concatenate(norms))
        if len(block_ids) > 1
        else (ids[0], norms[0])
    )
    for top_k in lists:
        for rows, codes, dot, shared, _ in top_k.entries():
            right_rows = block_offsets[np.searchsorted(block_ids, codes >> 32)] + (
                codes & 0xFFFFFFFF
            )
            columns = [
                top_k.ids.take(rows),
                ids.take(right_rows),
                top_k.norms[rows],
                norms[right_rows],
                dot,
                shared,
            ]
            yield pa.record_batch(
                columns, ["row_id_a", "row_id_b", "norm_a", "norm_b", "dot", "shared"]
            )


def _dictionary_encode(values: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    distinct = pc.unique(values).sort()
    return distinct, pc.index_in(values, distinct).to_numpy().astype(np.int64)


def _wrap_in_list_array(values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _group_offsets(groups: np.ndarray, count: int) -> np.ndarray:
    return np.r_[0, np.cumsum(np.bincount(groups, minlength=count))].astype(np.int32)


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def _split_by_cost(costs: np.ndarray, budget: int) -> np.ndarray:
    """Return the boundaries of chunks that cost about ``budget``, exceeding it by at most one element."""
    return np.r_[
        0, np.flatnonzero(np.diff((np.cumsum(costs) - costs) // budget)) + 1, len(costs)
    ]


def _iter_row_chunks(costs: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over row ranges that cost about ``_CHUNK_SIZE`` and do not cross a section boundary."""
    return pairwise(
        np.union1d(
            _split_by_cost(costs, _CHUNK_SIZE), np.arange(0, len(costs), _SECTION_ROWS)
        )
    )


def _compute_prefix_filter(
    rows: np.ndarray,
    starts: np.ndarray,
    cells: dict[str, np.ndarray],
    screen: PairFilter,
) -> dict:
    """Compute the prefix filter arrays for a block.

    ``skips`` flags the cells whose ``heft`` exceeds their row's cutoff in ``cuts``. Per row, ``masses`` is the mass
    of the skipped cells and ``hefty_masses`` is the mass of all cells with a positive ``heft``.
    """
    order = np.lexsort((-cells["heft"], rows))
    cumulative_mass = np.r_[0, np.cumsum(cells["mass"][order])]
    # The margin covers floating-point error in the cumulative sum, which runs across all rows.
    prefix_mass = (
        cumulative_mass[1:]
        - cumulative_mass[starts[rows]]
        + 1e-12 * cumulative_mass[-1]
    )
    must_index = screen.ceiling(prefix_mass, cells["norm"]) >= screen.lowest
    must_index |= np.arange(len(rows)) - starts[rows] >= _MAX_SKIPPED
    cutoffs = np.maximum.reduceat(
        np.where(must_index, cells["heft"][order], -np.inf), starts[:-1]
    )
    is_skipped = cells["heft"] > cutoffs[rows]
    skipped_mass, skippable_mass = (
        np.add.reduceat(cells["mass"] * mask, starts[:-1])
        for mask in (is_skipped, cells["heft"] > 0)
    )
    return {
        "skips": is_skipped,
        "cuts": cutoffs,
        "masses": skipped_mass,
        "hefty_masses": skippable_mass,
    }


class _SparseBlock:
    """A CSR block with row offsets in ``starts``. ``postings`` is an inverted index of unskipped cells by column."""

    weight = copies = is_known = skips = None

    def __init__(self, packed: pa.BinaryScalar) -> None:
        batch = pa.ipc.open_stream(packed.as_buffer()).read_next_batch()
        for name in batch.column_names:
            values = batch[name].values
            setattr(
                self,
                name,
                (
                    values
                    if name in ("ids", "keys")
                    else values.to_numpy(zero_copy_only=False)
                ),
            )
        self.rows = np.repeat(
            np.arange(len(self.ids), dtype=np.int32), np.diff(self.starts)
        )

    def names(self) -> tuple[pa.Array, np.ndarray]:
        """Return the row ids and norms, copied so that they do not keep the block in memory."""
        return self.ids.take(np.arange(len(self.ids))), self.norms.copy()

    def columns_in(self, other: _SparseBlock) -> np.ndarray:
        """Return each cell's column index in ``other``, or ``len(other.keys)`` if the column is missing there."""
        if not pa.types.is_integer(self.keys.type):
            return (
                pc.index_in(self.keys, other.keys)
                .fill_null(len(other.keys))
                .to_numpy()[self.columns]
            )
        keys = self.keys.to_numpy()
        other_keys = other.keys.to_numpy()
        indices = np.searchsorted(other_keys, keys)
        return np.where(
            other_keys.take(indices, mode="clip") == keys, indices, len(other_keys)
        )[self.columns]

    @cached_property
    def skipped(self) -> tuple[np.ndarray, np.ndarray]:
        return np.flatnonzero(self.skips), _group_offsets(
            self.rows[self.skips], len(self.ids)
        )

    @cached_property
    def addresses(self) -> np.ndarray:
        return self.rows.astype(np.int64) << 32 | self.columns


class _Tile:
    """The product of two blocks. Long columns, which many pairs share, are multiplied as dense matrices."""

    def __init__(
        self, left: _SparseBlock, right: _SparseBlock, screen: PairFilter
    ) -> None:
        self._left = left
        self._right = right
        self._screen = screen
        self._columns = left.columns_in(right)
        self._back = right.columns_in(left) if screen.ceiling else None
        self._lengths = np.r_[np.diff(right.offsets), 0].astype(np.int64)[self._columns]
        if screen.ceiling:
            self._lengths[left.skips] = 0
        self._long = []
        num_pairs = len(left.ids) * len(right.ids)
        if screen.sets_long_columns_apart and self._lengths.sum() > num_pairs / 5:
            match_counts = np.bincount(self._columns, self._lengths)
            if all(
                block.weight is None or np.isfinite(block.weight).all()
                for block in (left, right)
            ):
                long_columns = np.flatnonzero(match_counts > num_pairs / 200)
                limit = (
                    _LONG_COLUMNS
                    if screen.counts
                    else min(_LONG_COLUMNS, 32 * _CHUNK_SIZE // len(right.ids))
                )
                self._long = long_columns[
                    np.argsort(-match_counts[long_columns])[:limit]
                ]
        self._places = np.full(len(right.keys) + 1, -1)
        self._places[self._long] = np.arange(len(self._long))
        if len(self._long):
            self._lengths[self._places[self._columns] >= 0] = 0

    def sums(self, max_loss: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (left row, right row, dot, shared) in chunks within a section. May prune pairs above ``max_loss``."""
        left, is_dense = self._left, len(self._long) > 0
        if is_dense:
            self._spread_long_columns()
        costs = (
            np.add.reduceat(self._lengths, left.starts[:-1])
            + is_dense * len(self._right.ids) // 2
        )
        for start, end in _iter_row_chunks(costs):
            if costs[start:end].any():
                chunk = (
                    self._dense_sums(start, end, max_loss)
                    if is_dense
                    else self._sparse_sums(start, end)
                )
                yield self._with_skipped(*chunk) if self._screen.ceiling else chunk

    def _matches(self, start: int, end: int) -> tuple[np.ndarray | None, ...]:
        """Return (left row - ``start``, right row, product, copies) for every match. ``None`` means all ones."""
        left, right = self._left, self._right
        left_cells = left.starts[start] + np.flatnonzero(
            self._lengths[left.starts[start] : left.starts[end]]
        )
        lengths = self._lengths[left_cells]
        right_cells = right.postings.take(
            _concat_ranges(right.offsets[self._columns[left_cells]], lengths)
        ).astype(np.intp)
        rows, terms, copies = (
            None if values is None else np.repeat(values[left_cells], lengths)
            for values in (left.rows, left.weight, left.copies)
        )
        if self._screen.term:
            weights = (
                np.broadcast_to(side, len(right_cells))
                for side in (_at(terms, ...), _at(right.weight, right_cells))
            )
            terms = 1.0 * _at(copies, ...) * self._screen.term(*weights)
        elif right.weight is not None:
            terms = (
                right.weight.take(right_cells)
                if terms is None
                else terms * right.weight.take(right_cells)
            )
        return rows - np.int64(start), right.rows.take(right_cells), terms, copies

    def _sparse_sums(self, start: int, end: int) -> tuple[np.ndarray, ...]:
        rows, right_rows, terms, copies = self._matches(start, end)
        right_bits = len(self._right.ids).bit_length()
        index_bits = len(rows).bit_length()
        pairs = rows << right_bits | right_rows
        if terms is None and copies is None:
            pairs.sort()
        else:
            pairs = np.sort(pairs << index_bits | np.arange(len(pairs)))
            pairs, order = pairs >> index_bits, pairs & ((1 << index_bits) - 1)
        is_first = np.r_[True, pairs[1:] != pairs[:-1]]
        run_starts = np.flatnonzero(is_first)
        pairs, counts = pairs[run_starts], np.diff(run_starts, append=len(pairs))
        if self._screen.takes_largest:
            dot = (
                np.ones(len(run_starts))
                if terms is None
                else np.maximum.reduceat(terms[order], run_starts)
            )
        else:
            dot = (
                counts.astype(float)
                if terms is None
                else np.bincount(np.cumsum(is_first), terms[order])[1:]
            )
        shared = (
            counts if copies is None else np.add.reduceat(copies[order], run_starts)
        )
        return (
            (pairs >> right_bits) + start,
            pairs & ((1 << right_bits) - 1),
            dot,
            shared,
        )

    def _with_skipped(self, *partial_sums: np.ndarray) -> tuple[np.ndarray, ...]:
        """Prune pairs that cannot reach the minimum score, and add the skipped columns to the rest.

        Every shared column missing from a pair's sums is among those skipped by the row with the lower cutoff.
        """
        (rows, right_rows, dot, _), left, right, screen = (
            partial_sums,
            self._left,
            self._right,
            self._screen,
        )
        is_left = left.cuts[rows] <= right.cuts[right_rows]
        other_mass = np.where(
            is_left, right.hefty_masses[right_rows], left.hefty_masses[rows]
        )
        max_dot = dot + screen.gain(
            np.where(is_left, left.masses[rows], right.masses[right_rows]), other_mass
        )
        candidates = np.flatnonzero(
            screen.score(max_dot, left.norms[rows], right.norms[right_rows])
            >= screen.lowest
        )
        rows, right_rows, dot, shared, is_left = (
            values[candidates] for values in (*partial_sums, is_left)
        )
        sides = (is_left, left, rows, self._columns, right, right_rows), (
            ~is_left,
            right,
            right_rows,
            self._back,
            left,
            rows,
        )
        for mask, block, block_rows, columns, other, other_rows in sides:
            selected, (skipped, offsets) = np.flatnonzero(mask), block.skipped
            starts = offsets[block_rows[selected]]
            lengths = offsets[block_rows[selected] + 1] - starts
            for start, end in pairwise(_split_by_cost(lengths, _CHUNK_SIZE)):
                pairs = np.repeat(selected[start:end], lengths[start:end])
                cells = skipped[_concat_ranges(starts[start:end], lengths[start:end])]
                lookup_keys = other_rows[pairs] << 32 | columns[cells]
                other_cells = np.searchsorted(other.addresses, lookup_keys)
                is_match = other.addresses.take(other_cells, mode="clip") == lookup_keys
                pairs = pairs[is_match]
                cells = cells[is_match]
                other_cells = other_cells[is_match]
                np.add.at(
                    dot,
                    pairs,
                    1.0 * _at(block.weight, cells) * _at(other.weight, other_cells),
                )
                np.add.at(shared, pairs, _at(block.copies, cells))
        return rows, right_rows, dot, shared

    def _spread_long_columns(self) -> None:
        """Densify the right block's long columns. Rows are grouped by norm, with members a fixed stride apart."""
        right = self._right
        norm_order = np.argsort(right.norms, kind="stable")
        ranks = np.arange(len(right.ids))
        self._members = np.pad(
            norm_order, (0, -len(norm_order) % _GROUP_SIZE), "edge"
        ).reshape(-1, _GROUP_SIZE)
        self._slots = np.empty_like(norm_order)
        self._slots[norm_order] = (
            ranks % _GROUP_SIZE * len(self._members) + ranks // _GROUP_SIZE
        )
        cells = np.flatnonzero(self._places[right.columns] >= 0)
        idx = self._places[right.columns[cells]], self._slots[right.rows[cells]]
        self._weights, self._holds = np.zeros((2, len(self._long), self._members.size))
        self._weights[idx], self._holds[idx] = _at(right.weight, cells), 1

    def _dense_sums(
        self, start: int, end: int, max_loss: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        left, screen = self._left, self._screen
        cells = np.arange(left.starts[start], left.starts[end])
        cells = cells[self._places[self._columns[cells]] >= 0]
        idx = left.rows[cells] - start, self._places[self._columns[cells]]
        weights, counts = np.zeros((2, end - start, len(self._long)))
        weights[idx], counts[idx] = _at(left.weight, cells), _at(left.copies, cells)
        dot, shared = weights @ self._weights, counts @ self._holds
        rows, right_rows, *sparse_terms = self._matches(start, end)
        for total, values in zip((dot, shared), sparse_terms):
            np.add.at(
                total.reshape(-1),
                rows * self._members.size + self._slots[right_rows],
                1.0 * _at(values, ...),
            )

        dot, shared = (
            total.reshape(end - start, _GROUP_SIZE, -1) for total in (dot, shared)
        )
        norms = left.norms[start:end, None]
        norm_bounds = self._right.norms[self._members[:, [0, -1]].T]
        max_score = np.max(
            [
                screen.score(sums, norms, bound)
                for sums in (dot.min(1), dot.max(1))
                for bound in norm_bounds
            ],
            axis=0,
        )
        rows, groups = np.nonzero(
            ~(
                (max_score < screen.lowest)
                | (screen.loss(max_score) > max_loss[start:end, None])
            )
        )
        dot, right_rows = dot[rows, :, groups], self._members[groups]
        losses = screen.loss(
            screen.score(dot, norms[rows], self._right.norms[right_rows])
        )
        candidates, member = idx = np.nonzero(
            (dot != 0) & (losses <= max_loss[rows + start, None])
        )
        return (
            rows[candidates] + start,
            right_rows[idx],
            dot[idx],
            shared[rows[candidates], member, groups[candidates]].astype(np.int64),
        )


class _MaskedTile(_Tile):
    """The product of two binary blocks, with long columns stored as bitmasks.

    Each left row is compared only with the groups of right rows that could enter its top-k list.
    """

    def sums(self, max_loss: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        if not len(self._long):
            yield from super().sums(max_loss)
            return
        self._own, self._other = self._masks(self._left, self._columns), self._masks(
            self._right, self._right.columns
        )
        row_classes, min_losses = self._bound_groups()
        costs = np.add.reduceat(self._lengths, self._left.starts[:-1])
        for start, end in _iter_row_chunks(costs):
            seen_pairs = np.array([-1])
            if costs[start:end].any():
                rows, right_rows, _, shared = self._sparse_sums(start, end)
                seen_pairs = rows << 32 | right_rows
                shared = shared + self._common_bits(rows, right_rows, self._other)
                yield rows, right_rows, shared.astype(float), shared
            groups, rows = np.nonzero(
                ~(min_losses[row_classes[start:end]] > max_loss[start:end, None]).T
            )
            step = max(_CHUNK_SIZE // self._members.shape[1], 1)
            for i in range(0, len(rows), step):
                yield self._through_bits(
                    rows[i : i + step] + start,
                    groups[i : i + step],
                    max_loss,
                    seen_pairs,
                )

    def _masks(self, block: _SparseBlock, columns: np.ndarray) -> np.ndarray:
        """Return bitmasks of each row's long columns, indexed by (word, row)."""
        cells = np.flatnonzero(self._places[columns] >= 0)
        bit_idx = self._places[columns[cells]]
        masks = np.zeros((-(-len(self._long) // 64), len(block.ids)), np.uint64)
        np.add.at(
            masks,
            (bit_idx // 64, block.rows[cells]),
            np.uint64(1) << (bit_idx % 64).astype(np.uint64),
        )
        return masks

    def _common_bits(
        self, rows: np.ndarray, right_idx: np.ndarray, masks: np.ndarray
    ) -> np.ndarray:
        return sum(
            np.bitwise_count(left[rows] & right[right_idx]).astype(np.int16)
            for left, right in zip(self._own, masks)
        )

    def _bound_groups(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each left row's class, by norm and popcount, and a lower bound on the loss per (class, group)."""
        left_popcounts, right_popcounts = (
            np.bitwise_count(masks).sum(0, dtype=float)
            for masks in (self._own, self._other)
        )
        order = np.lexsort((right_popcounts, self._right.norms))
        group_size = max(_GROUP_SIZE, -(-len(order) // _MASK_GROUPS))
        self._members = np.pad(order, (0, -len(order) % group_size), "edge").reshape(
            -1, group_size
        )
        padded = np.pad(self._other[:, order], ((0, 0), (0, -len(order) % group_size)))
        self._grouped = padded.reshape(len(padded), -1, group_size)
        self._ends = self._right.norms[self._members[:, [0, -1]].T]
        classes, row_classes = np.unique(
            self._left.norms + 1j * left_popcounts, return_inverse=True
        )
        max_popcounts = right_popcounts[self._members].max(1)
        chunks = np.array_split(
            classes[:, None], 1 + len(classes) * len(max_popcounts) // _CHUNK_SIZE
        )
        losses = [
            self._least_loss(
                1.0, np.minimum(chunk.imag, max_popcounts), chunk.real, self._ends
            )
            for chunk in chunks
        ]
        return row_classes, np.concatenate(losses)

    def _least_loss(
        self,
        min_dot: np.ndarray | float,
        max_dot: np.ndarray,
        norms: np.ndarray,
        norm_bounds: np.ndarray,
    ) -> np.ndarray:
        """Return a lower bound on the loss over the given ranges of dot and right norm, or NaN if there is no bound."""
        screen = self._screen
        max_score = reduce(
            np.maximum,
            (
                screen.score(dot, norms, bound)
                for dot in (min_dot, max_dot)
                for bound in norm_bounds
            ),
        )
        return np.where(
            (max_dot == 0) | (max_score < screen.lowest), np.inf, screen.loss(max_score)
        )

    def _through_bits(
        self,
        rows: np.ndarray,
        groups: np.ndarray,
        max_loss: np.ndarray,
        seen_pairs: np.ndarray,
    ) -> tuple:
        """Return (row, group member) pairs within ``max_loss``, except ``seen_pairs`` from the sparse columns."""
        screen = self._screen
        norms = self._left.norms[rows]
        shared = self._common_bits(rows[:, None], groups, self._grouped)
        min_dot = np.maximum(shared.min(1), 1).astype(float)
        max_dot = shared.max(1).astype(float)
        min_loss = self._least_loss(min_dot, max_dot, norms, self._ends[:, groups])
        candidates = np.flatnonzero(
            ~((min_loss > max_loss[rows]) | (min_loss == np.inf))
        )
        rows = rows[candidates]
        shared = shared[candidates]
        right_rows = self._members[groups[candidates]]
        losses = screen.loss(
            screen.score(
                shared.astype(float),
                norms[candidates, None],
                self._right.norms[right_rows],
            )
        )
        idx = np.nonzero((shared > 0) & (losses <= max_loss[rows, None]))
        rows = rows[idx[0]]
        right_rows = right_rows[idx]
        shared = shared[idx].astype(np.int64)
        pairs = rows << 32 | right_rows
        is_new = (
            seen_pairs.take(np.searchsorted(seen_pairs, pairs), mode="clip") != pairs
        )
        return (
            rows[is_new],
            right_rows[is_new],
            shared[is_new].astype(float),
            shared[is_new],
        )


def _at(values: np.ndarray | None, indices: np.ndarray) -> np.ndarray | int:
    return 1 if values is None else values[indices]


class _TopKLists:
    """Running top-k lists for a block's rows. ``bar`` is the pruning threshold: the loss of a full list's last entry."""

    def __init__(self, block: _SparseBlock, screen: PairFilter) -> None:
        self._screen, (self.ids, self.norms) = screen, block.names()
        self.bar = np.full(len(self.ids), np.inf)
        self._last_code = np.full(len(self.ids), np.iinfo(np.int64).max)
        self._sections = [[] for _ in range(0, len(self.ids), _SECTION_ROWS)]

    def offer(
        self,
        rows: np.ndarray,
        codes: np.ndarray,
        dot: np.ndarray,
        shared: np.ndarray,
        scores: np.ndarray,
    ):
        """Add candidate pairs from one section. ``codes`` identify the right rows and sort in the order of their ids."""
        screen = self._screen
        losses = self._screen.loss(scores)
        idx = np.flatnonzero(
            (losses <= self.bar[rows])
            & (scores >= screen.lowest)
            & (screen.keeps_zero | (dot != 0))
        )
        idx = idx[self._beat_bar(rows[idx], codes[idx], losses[idx])]
        if len(idx):
            chunks = self._sections[rows[0] // _SECTION_ROWS]
            chunks.append(
                [values[idx] for values in (rows, codes, dot, shared, losses)]
            )
            if (
                screen.k
                and sum(len(chunk[0]) for chunk in chunks)
                > 1.5 * screen.k * _SECTION_ROWS
            ):
                self._trim(chunks)

    def entries(self) -> Iterator[list[np.ndarray]]:
        """Drain the lists. If ``k`` is set, each row's entries are contiguous within one chunk and sorted best first."""
        for chunks in filter(None, self._sections):
            if self._screen.k:
                self._trim(chunks)
                rows, codes, _, _, losses = chunks[0]
                order = np.lexsort(
                    (codes, losses, (rows % _SECTION_ROWS).astype(np.int16))
                )
                chunks[0] = [values[order] for values in chunks[0]]
            while chunks:
                yield chunks.pop()

    def _beat_bar(
        self, rows: np.ndarray, codes: np.ndarray, losses: np.ndarray
    ) -> np.ndarray:
        max_loss = self.bar[rows]
        return (losses < max_loss) | (
            (losses == max_loss) & (codes <= self._last_code[rows])
        )

    def _trim(self, chunks: list[list[np.ndarray]]) -> None:
        rows, codes, _, _, losses = entries = [
            np.concatenate(values) for values in zip(*chunks)
        ]
        section_start = rows[0] - rows[0] % _SECTION_ROWS
        local_rows = (rows % _SECTION_ROWS).astype(np.int16)
        full_rows, cutoffs = _nth_smallest(
            local_rows, losses, np.full(_SECTION_ROWS, self._screen.k)
        )
        self.bar[section_start + full_rows] = cutoffs
        is_tied = losses == self.bar[rows]
        num_better = np.bincount(
            local_rows[losses < self.bar[rows]], minlength=_SECTION_ROWS
        )
        full_rows, cutoffs = _nth_smallest(
            local_rows[is_tied], codes[is_tied], self._screen.k - num_better
        )
        self._last_code[section_start + full_rows] = cutoffs
        top_k_idx = np.flatnonzero(self._beat_bar(rows, codes, losses))
        chunks[:] = [[values[top_k_idx] for values in entries]]


def _nth_smallest(
    groups: np.ndarray, values: np.ndarray, n: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the groups with at least ``n[group]`` values, and the ``n[group]``-th smallest value of each."""
    order = np.argsort(values)
    starts = _group_offsets(groups, len(n))
    order = order[np.argsort(groups[order], kind="stable")]
    full_groups = np.flatnonzero(np.diff(starts) >= n)
    return full_groups, values[order[starts[full_groups] + n[full_groups] - 1]]
