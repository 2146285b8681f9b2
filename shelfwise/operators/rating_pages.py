"""Executor-side routines for ``least_squares`` that process one page of ratings at a time."""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from types import SimpleNamespace
from typing import Any

import numpy as np
import pyarrow as pa

from shelfwise.functions.hashing import DEFAULT_SEED, splitmix64

# A page's grouping key, ``turn``, satisfies turn % n_blocks == block and exceeds every block ID.
PAGE_SCHEMA = "block int, turn int, side string, ratings binary, lots binary"
# Vectors have their own column so that the receiver can read them without copying.
MESSAGE_SCHEMA = "block int, keys binary, vectors array<double>"
FACTOR_SCHEMA = "id long, n_ratings long, features array<double>"
ERROR_SUMS_SCHEMA = """n_train long, n_held_out long, n_scored long,
    constant double, train double, test double, absolute double"""


@dataclass(frozen=True)
class AlsSettings:
    """Hyperparameters of the ALS model."""

    rank: int = 4
    iterations: int = 10
    regularization: float = 0.01
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if min(self.rank, self.iterations, self.regularization) <= 0:
            raise ValueError(
                f"rank, iterations and regularization must be positive: {self}"
            )


def solve_normal_equations(sums: np.ndarray, settings: AlsSettings) -> np.ndarray:
    """Solve the regularized normal equations for each key's factor vector.

    Each row of ``sums`` aggregates one key's ratings: the count, the upper triangle of the outer
    products of the other side's vectors, and those vectors weighted by rating.
    """
    rank, (rows, columns) = settings.rank, np.triu_indices(settings.rank)
    systems = np.zeros((len(sums), rank, rank))
    systems[:, rows, columns] = systems[:, columns, rows] = sums[:, 1:-rank]
    systems += settings.regularization * sums[:, 0, None, None] * np.eye(rank)
    return np.linalg.solve(systems, sums[:, -rank:, None])[..., 0]


def pack_page(entries: pa.Table, n_blocks: int) -> pa.Table:
    """Serialize one page: both sides' IDs, each entry's index into them, and key-to-block routes.

    Training entries come first. Only user pages retain the held-out entries.
    """
    entries = entries.sort_by(
        [(name, "ascending") for name in ("held_out", "id", "other_id")]
    )
    columns = {
        name: entries[name].to_numpy()
        for name in entries.column_names
        if name != "side"
    }
    side = entries["side"][0].as_py()
    n_train = np.count_nonzero(~columns["held_out"])
    entry_slice = slice(None if side == "user" else n_train)
    ids, first_key_rows, key_indices = np.unique(
        columns["id"], return_index=True, return_inverse=True
    )
    other_ids, first_other_rows, other_indices = np.unique(
        columns["other_id"][entry_slice], return_index=True, return_inverse=True
    )
    broadcast_routes = np.arange(n_blocks)[:, None] * len(ids) + np.flatnonzero(
        ~columns["whole"][first_key_rows]
    )
    page = SimpleNamespace(
        block=int(columns["page"][0]) % n_blocks,
        ids=ids,
        whole=columns["whole"][first_key_rows],
        routes=np.union1d(
            columns["other_block"].astype(np.int64) * len(ids) + key_indices,
            broadcast_routes,
        ),
        partner_gaps=np.diff(other_ids, prepend=0),
        owner=_downcast_counts(key_indices[entry_slice]),
        partner=_downcast_counts(other_indices),
        n=_downcast_counts(columns["n"][entry_slice]),
        values=columns["normalized"][entry_slice],
        n_fitted=n_train,
    )
    init_hashes = (
        columns["lot"][first_other_rows].tobytes() if side == "product" else b""
    )
    partition_keys = {
        "block": np.int32([page.block]),
        "turn": np.int32([n_blocks + columns["page"][0]]),
    }
    return pa.table(
        partition_keys
        | {"side": [side], "ratings": [_serialize(page)], "lots": [init_hashes]}
    )


class MessageBuffer:
    """Buffer of the vectors a block has received; the only state a task retains between pages."""

    def __init__(self, settings: AlsSettings):
        self.settings = settings
        self._block: int | None = None

    def receive(self, messages: pa.Table) -> None:
        """Load and index all messages for one block without copying their vectors."""
        self._block = messages["block"][0].as_py()
        partials = [
            (keys.split_ids, keys.sums) for keys in map(_deserialize, messages["keys"])
        ]
        split_ids, sums = _added(partials)
        flat_chunks = (
            np.asarray(chunk.flatten()) for chunk in messages["vectors"].chunks
        )
        self._chunks = [
            values.reshape(-1, self.settings.rank) for values in flat_chunks
        ]
        self._chunks.append(solve_normal_equations(sums, self.settings))

        def iter_positions_and_ids() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            start = 0
            unsplit_ids = (
                np.cumsum(_deserialize(keys).gaps) for keys in messages["keys"]
            )
            for ids in chain(unsplit_ids, [split_ids]):
                yield np.arange(start, start + len(ids)), ids
                start += len(ids)

        # Rereading the messages uses less memory than holding their IDs alongside the index.
        size = sum(map(len, self._chunks))
        self._ids, self._places = np.empty(size, np.int64), np.empty(
            size, np.min_scalar_type(size)
        )
        for positions, ids in iter_positions_and_ids():
            self._ids[positions] = ids
        self._ids.sort()
        for positions, ids in iter_positions_and_ids():
            self._places[np.searchsorted(self._ids, ids)] = positions

    def open_page(self, packed_page: pa.Table) -> SimpleNamespace:
        """Deserialize a single page, which must belong to the buffered block."""
        (page,) = map(_deserialize, packed_page["ratings"])
        if page.block != self._block:
            raise RuntimeError(
                f"A page of block {page.block} came before the block's messages."
            )
        return page

    def vectors(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the vectors for ``ids`` and a mask of known IDs. Unknown IDs get zero vectors."""
        indices = np.searchsorted(self._ids, ids)
        is_known = indices < len(self._ids)
        is_known[is_known] = self._ids[indices[is_known]] == ids[is_known]
        positions = np.full(len(ids), -1)
        positions[is_known] = self._places[indices[is_known]]
        vectors = np.zeros((len(ids), self._chunks[-1].shape[1]))
        for chunk in self._chunks:
            in_chunk = np.flatnonzero((positions >= 0) & (positions < len(chunk)))
            vectors[in_chunk] = chunk[positions[in_chunk]]
            positions -= len(chunk)
        return vectors, is_known


def build_initial_messages(
    pages: pa.Table, settings: AlsSettings, is_last_iteration: bool
) -> pa.Table:
    """Build a product block's outgoing messages from seeded initial user vectors."""
    dimension_hashes = splitmix64(np.arange(settings.rank) + (settings.seed << 16))
    outgoing = []
    for page, init_hashes in zip(
        map(_deserialize, pages["ratings"]), pages["lots"], strict=True
    ):
        random_bits = splitmix64(
            splitmix64(np.frombuffer(init_hashes.as_py(), np.int64))[:, None]
            ^ dimension_hashes
        )
        outgoing.append(
            _build_outgoing_messages(
                page, random_bits / 2**64, settings, is_last_iteration
            )
        )
    return pa.concat_tables(outgoing)


def answers(
    packed_page: pa.Table,
    messages: pa.Table,
    buffer: MessageBuffer,
    is_last_iteration: bool,
    keep_local: bool,
) -> pa.Table:
    """Process one group, either a block's ``messages`` or one page, and return outgoing messages.

    With ``keep_local``, the incoming messages and the block's own vectors are routed back to the
    same block. Partial sums of split keys still go to all blocks.
    """
    if len(messages):
        buffer.receive(messages)
        return messages if keep_local else messages.schema.empty_table()
    page = buffer.open_page(packed_page)
    if keep_local:
        broadcast_routes = page.routes[~page.whole[page.routes % len(page.ids)]]
        page.routes = np.union1d(
            page.block * len(page.ids) + np.arange(len(page.ids)), broadcast_routes
        )
    other_vectors, _ = buffer.vectors(np.cumsum(page.partner_gaps))
    return _build_outgoing_messages(
        page, other_vectors, buffer.settings, is_last_iteration
    )


def iter_factor_batches(
    messages: Iterator[pa.RecordBatch], settings: AlsSettings
) -> Iterator[pa.RecordBatch]:
    """Yield ``FACTOR_SCHEMA`` batches from a block's final messages, one message at a time."""
    partials = []
    for batch in messages:
        for keys, flat_vectors in zip(
            map(_deserialize, batch["keys"]), batch["vectors"], strict=True
        ):
            vectors = np.asarray(flat_vectors.values).reshape(-1, settings.rank)
            yield _factors(np.cumsum(keys.gaps), keys.counts, vectors)
            partials.append((keys.split_ids, keys.sums))
    ids, sums = _added(partials)
    yield _factors(ids, sums[:, 0], solve_normal_equations(sums, settings))


def error_sums(
    packed_page: pa.Table, messages: pa.Table, buffer: MessageBuffer
) -> pa.Table:
    """Compute the ``ERROR_SUMS_SCHEMA`` row for one user page.

    For the group that holds the final ``messages``, buffer them and return an empty table.
    """
    if len(messages):
        buffer.receive(messages)
        return pa.table({})
    page = buffer.open_page(packed_page)
    user_vectors, is_known_user = buffer.vectors(page.ids)
    product_vectors, is_known_product = buffer.vectors(np.cumsum(page.partner_gaps))
    errors = (
        np.einsum("ij,ij->i", user_vectors[page.owner], product_vectors[page.partner])
        - page.values
    )
    counts = page.n.astype(np.int64)
    is_train = np.arange(len(errors)) < page.n_fitted
    is_scored = ~is_train & is_known_user[page.owner] & is_known_product[page.partner]
    sums = {
        "n_train": counts[is_train].sum(),
        "n_held_out": counts[~is_train].sum(),
        "n_scored": counts[is_scored].sum(),
        "constant": counts[is_scored] @ (page.values[is_scored] - 1) ** 2,
        "train": counts[is_train] @ errors[is_train] ** 2,
        "test": counts[is_scored] @ errors[is_scored] ** 2,
        "absolute": counts[is_scored] @ np.abs(errors[is_scored]),
    }
    return pa.Table.from_pylist([sums])


def _build_outgoing_messages(
    page: SimpleNamespace,
    other_vectors: np.ndarray,
    settings: AlsSettings,
    with_counts: bool,
) -> pa.Table:
    """Solve for this page's keys and build one message per block that needs any of them."""
    train_slice = slice(page.n_fitted)
    key_indices = page.owner[train_slice].astype(np.intp)
    counts = page.n[train_slice].astype(float)
    x = np.ascontiguousarray(other_vectors.T).take(page.partner[train_slice], axis=1)
    weighted = counts * x
    upper_indices = zip(*np.triu_indices(settings.rank), strict=True)

    def sum_by_key(terms: np.ndarray) -> np.ndarray:
        return np.bincount(key_indices, terms, minlength=len(page.ids))

    sums = np.column_stack(
        [
            sum_by_key(counts),
            *(sum_by_key(weighted[i] * x[j]) for i, j in upper_indices),
            *(
                sum_by_key(page.values[train_slice] * component)
                for component in weighted
            ),
        ]
    )
    has_train_data = sums[:, 0] > 0
    is_unsplit = has_train_data & page.whole
    is_split = has_train_data & ~page.whole
    vectors = np.zeros((len(sums), settings.rank))
    vectors[is_unsplit] = solve_normal_equations(sums[is_unsplit], settings)

    target_blocks, route_offsets = np.unique(
        page.routes // len(page.ids), return_index=True
    )
    keys, outgoing_vectors = [], []
    for indices in np.split(page.routes % len(page.ids), route_offsets[1:]):
        unsplit_indices = indices[is_unsplit[indices]]
        split_indices = indices[is_split[indices]]
        payload = SimpleNamespace(
            gaps=np.diff(page.ids[unsplit_indices], prepend=0),
            counts=sums[unsplit_indices, 0] if with_counts else None,
            split_ids=page.ids[split_indices],
            sums=sums[split_indices],
        )
        keys.append(_serialize(payload))
        outgoing_vectors.append(vectors[unsplit_indices].ravel())
    offsets = np.cumsum([0, *map(len, outgoing_vectors)], dtype=np.int32)
    outgoing_vectors = pa.ListArray.from_arrays(
        offsets, np.concatenate(outgoing_vectors)
    )
    return pa.table(
        {
            "block": target_blocks.astype(np.int32),
            "keys": keys,
            "vectors": outgoing_vectors,
        }
    )


def _factors(
    ids: np.ndarray, counts: np.ndarray, vectors: np.ndarray
) -> pa.RecordBatch:
    features = pa.FixedSizeListArray.from_arrays(vectors.ravel(), vectors.shape[1])
    columns = [ids, counts.astype(np.int64), features.cast(pa.list_(pa.float64()))]
    return pa.record_batch(columns, names=["id", "n_ratings", "features"])


def _added(
    partials: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate the partial sums of split keys, returning the distinct IDs and their totals."""
    partial_ids, partial_sums = map(np.concatenate, zip(*partials, strict=True))
    ids, key_indices = np.unique(partial_ids, return_inverse=True)
    sums = np.zeros((len(ids), partial_sums.shape[1]))
    np.add.at(sums, key_indices, partial_sums)
    return ids, sums


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def _serialize(payload: Any) -> bytes:
    pickled = pickle.dumps(payload)
    return len(pickled).to_bytes(8) + pa.compress(pickled, "zstd", asbytes=True)


def _deserialize(value: pa.BinaryScalar) -> Any:
    buffer = value.as_buffer()
    return pickle.loads(
        pa.decompress(buffer[8:], int.from_bytes(buffer[:8]), "zstd", asbytes=True)
    )
