"""Pattern growth on flat arrays, vectorised across branches. See :mod:`shelfmate.mining.growth` for terminology."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Child branches are expanded in groups of about this many entries.
_MAX_GROUP_ENTRIES = 200_000


class _BranchBatch(NamedTuple):
    """A columnar batch of branches: three per-branch arrays, two per-basket arrays and three per-entry arrays."""

    core: pa.ListArray
    implied: pa.ListArray
    floor: np.ndarray
    branch: np.ndarray
    copies: np.ndarray
    basket: np.ndarray
    item: np.ndarray
    is_later: np.ndarray


def search_branches(
    batches: Iterator[pa.RecordBatch], closed: bool, budget: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Search branches depth first, and yield a row with a ``support`` for each expanded branch.

    Once the task has processed ``budget`` entries beyond its input, it yields the baskets of the remaining branches
    for other tasks to continue. This spreads a dense branch across tasks, however small its input is.
    """

    def build_batch(**columns: pa.Array | np.ndarray) -> pa.RecordBatch:
        num_rows = len(columns["core"])
        return pa.record_batch(
            [
                columns.get(field.name, pa.nulls(num_rows, field.type))
                for field in schema
            ],
            schema,
        )

    for batch in filter(len, batches):
        item_dictionary, roots = _read(batch)
        stack = [iter([roots])]
        while stack:
            if (branches := next(stack[-1], None)) is None:
                stack.pop()
            elif budget > 0 or branches is roots:
                budget -= (
                    0
                    if branches is roots
                    else len(branches.item) + len(branches.branch)
                )
                itemsets, children = _expand_branches(branches, item_dictionary, closed)
                stack.append(children)
                yield build_batch(**itemsets)
            else:
                yield build_batch(**_to_basket_rows(branches, item_dictionary))


def _read(batch: pa.RecordBatch) -> tuple[pa.Array, _BranchBatch]:
    baskets = batch["baskets"].flatten()
    item_lists = baskets.field("earlier"), baskets.field("later")
    items = pa.concat_arrays(
        [lists.flatten() for lists in item_lists]
    ).dictionary_encode()
    return items.dictionary, _BranchBatch(
        batch["core"],
        batch["implied"],
        batch["floor"].to_numpy(),
        _parent_indices(batch["baskets"]),
        baskets.field("copies").to_numpy(),
        np.concatenate([_parent_indices(lists) for lists in item_lists]),
        items.indices.to_numpy(),
        np.arange(len(items)) >= len(item_lists[0].flatten()),
    )


def _expand_branches(
    branches: _BranchBatch, item_dictionary: pa.Array, closed: bool
) -> tuple[dict, Iterator[_BranchBatch]]:
    """Return the branches' itemsets and an iterator over their children. A *candidate* is a (branch, item) pair."""
    num_branches = len(branches.floor)
    support = np.bincount(branches.branch, branches.copies, num_branches).astype(
        np.int64
    )
    candidates, candidate_idx = np.unique(
        branches.branch[branches.basket] << 32 | branches.item, return_inverse=True
    )
    parent = candidates >> 32
    item = candidates & 0xFFFFFFFF
    item_support = np.bincount(candidate_idx, branches.copies[branches.basket])
    is_later = np.zeros(len(candidates), bool)
    is_later[candidate_idx] = branches.is_later

    in_closure = (item_support >= branches.floor[parent]) & (
        item_support == support[parent]
    )
    is_new = np.bincount(parent[in_closure & ~is_later], minlength=num_branches) == 0
    is_extension = (
        (item_support >= branches.floor[parent]) & ~in_closure & is_new[parent]
    )
    implied = _append_to_lists(
        branches.implied, parent[in_closure], item_dictionary.take(item[in_closure])
    )
    itemsets = {
        "core": branches.core.filter(is_new),
        "implied": implied.filter(is_new),
        "support": support[is_new],
        "extendable": np.bincount(parent[is_extension], minlength=num_branches)[is_new]
        > 0,
    }

    def iter_children() -> Iterator[_BranchBatch]:
        # Sort each basket with the earlier items first, then the later items by ascending support.
        item_rank = np.argsort(np.lexsort([item_support, is_later]))
        entry_idx = np.flatnonzero(is_extension[candidate_idx])
        entry_idx = entry_idx[
            np.argsort(
                branches.basket[entry_idx] << 32 | item_rank[candidate_idx[entry_idx]]
            )
        ]
        basket = branches.basket[entry_idx]
        entry_candidate = candidate_idx[entry_idx]
        offsets = _sizes_to_offsets(np.bincount(basket, minlength=len(branches.branch)))
        pivots = np.flatnonzero(is_later[entry_candidate])
        pivots = pivots[np.argsort(entry_candidate[pivots])]
        starts = offsets[basket[pivots]] if closed else pivots
        sizes = offsets[basket[pivots] + 1] - starts - 1
        group = (
            np.cumsum(np.bincount(entry_candidate[pivots], sizes + 1))[
                entry_candidate[pivots]
            ]
            // _MAX_GROUP_ENTRIES
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(group, prepend=-1)), len(pivots)]
        ):
            group_pivots = pivots[start:end]
            group_sizes = sizes[start:end]
            extensions, branch = np.unique(
                entry_candidate[group_pivots], return_inverse=True
            )
            child_basket = np.repeat(np.arange(len(group_pivots)), group_sizes)
            entry = (
                np.arange(len(child_basket))
                + (starts[start:end] - _sizes_to_offsets(group_sizes)[:-1])[
                    child_basket
                ]
            )
            after_pivot = entry >= group_pivots[child_basket]
            core = _append_to_lists(
                branches.core.take(parent[extensions]),
                np.arange(len(extensions)),
                item_dictionary.take(item[extensions]),
            )
            inherited = (
                implied.take(parent[extensions]),
                branches.floor[parent[extensions]],
            )
            entries = (
                child_basket,
                item[entry_candidate[entry + after_pivot]],
                after_pivot,
            )
            yield _BranchBatch(
                core,
                *inherited,
                branch,
                branches.copies[basket[group_pivots]],
                *entries,
            )

    return itemsets, iter_children()


def _to_basket_rows(branches: _BranchBatch, item_dictionary: pa.Array) -> dict:
    """Convert child branches to one row per basket. Entries must already be sorted by basket."""

    def collect_items(mask: np.ndarray) -> pa.ListArray:
        sizes = np.bincount(branches.basket[mask], minlength=len(branches.branch))
        return pa.ListArray.from_arrays(
            _sizes_to_offsets(sizes), item_dictionary.take(branches.item[mask])
        )

    branch_columns = {
        name: getattr(branches, name).take(branches.branch)
        for name in ("core", "implied", "floor")
    }
    return {
        **branch_columns,
        "earlier": collect_items(~branches.is_later),
        "later": collect_items(branches.is_later),
        "copies": branches.copies,
    }


def _append_to_lists(
    lists: pa.ListArray, list_indices: np.ndarray, values: pa.Array
) -> pa.ListArray:
    """Append each value to the list given by its entry in ``list_indices``."""
    list_indices = np.concatenate([_parent_indices(lists), list_indices])
    merged = pa.concat_arrays([lists.flatten(), values]).take(
        np.argsort(list_indices, kind="stable")
    )
    return pa.ListArray.from_arrays(
        _sizes_to_offsets(np.bincount(list_indices, minlength=len(lists))), merged
    )


def _parent_indices(lists: pa.ListArray) -> np.ndarray:
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())


def _sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])
