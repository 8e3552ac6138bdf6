"""Wavelet matrix for a single token shard (Claude et al., 2015).

Token ids are first mapped to codes in frequency order, so a shard has only as many bit planes as its
alphabet needs, and the upper planes are mostly zeros and compress well. Plane 0 holds the most
significant bit of every code. The codes are then stably sorted by that bit, the next plane holds their
second bit in the new order, and so on. Traversal costs one rank per plane going down and one select
per plane going up.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

from fleetwatt.llm.batches import lengths_to_offsets

_BLOCK_BITS = 512

# Planes are built and decoded in chunks of this many ids so the working arrays stay in the CPU cache.
_CHUNK_SIZE = 1 << 15

# Row n has the first n bits of a block set.
_PREFIX_MASKS = np.packbits(
    np.tri(_BLOCK_BITS, k=-1, dtype=bool), axis=1, bitorder="little"
).view("<u8")


class BitPlane:
    """A packed bit vector with one cumulative count per 512 bits for constant-time rank queries."""

    def __init__(self, packed: bytes, length: int):
        self.length = length
        padded = packed.ljust((length // _BLOCK_BITS + 1) * _BLOCK_BITS // 8, b"\0")
        self._blocks = np.frombuffer(padded, "<u8").reshape(-1, _BLOCK_BITS // 64)
        self._ones_before = lengths_to_offsets(
            np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        )
        self.zeros = length - int(self._ones_before[-1])

    def runs(self) -> Iterator[np.ndarray]:
        """Yield all bits, unpacked one chunk at a time."""
        packed = self._blocks.view(np.uint8).ravel()
        for start in range(0, self.length, _CHUNK_SIZE):
            count = min(_CHUNK_SIZE, self.length - start)
            yield np.unpackbits(
                packed[start // 8 : (start + _CHUNK_SIZE) // 8],
                count=count,
                bitorder="little",
            ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._blocks.view(np.uint8).ravel()[positions >> 3] >> (positions & 7) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, bit_offset = np.divmod(positions, _BLOCK_BITS)
        rank_in_block = np.bitwise_count(
            self._blocks[block] & _PREFIX_MASKS[bit_offset]
        ).sum(axis=1, dtype=np.int64)
        return self._ones_before[block] + rank_in_block

    def select(
        self, bit: bool, ranks: np.ndarray, batch_size: int = 4096
    ) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        prefix_counts = (
            self._ones_before
            if bit
            else np.arange(len(self._ones_before)) * _BLOCK_BITS - self._ones_before
        )
        positions = np.empty(len(ranks), np.int64)
        for start in range(0, len(ranks), batch_size):
            batch_ranks = ranks[start : start + batch_size]
            block = np.searchsorted(prefix_counts, batch_ranks, side="right") - 1
            matches = (
                np.unpackbits(
                    self._blocks[block].view(np.uint8), axis=1, bitorder="little"
                )
                == bit
            )
            bit_offset = (
                matches.cumsum(axis=1, dtype=np.int16)
                > (batch_ranks - prefix_counts[block])[:, None]
            ).argmax(axis=1)
            positions[start : start + batch_size] = block * _BLOCK_BITS + bit_offset
        return positions

    def follow(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map each position to its position in the next plane, given its bit in this one."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


def _split_chunks(
    values: np.ndarray, chunk_size: int = _CHUNK_SIZE
) -> list[np.ndarray]:
    return [
        values[start : start + chunk_size]
        for start in range(0, len(values), chunk_size)
    ]


def _stable_partition_by_bit(
    values: np.ndarray, bit_chunks: Iterable[np.ndarray]
) -> None:
    """Stably partition ``values`` in place, moving those whose bit is set to the end."""
    num_zeros, set_chunks = 0, []
    for chunk, bits in zip(_split_chunks(values), bit_chunks, strict=True):
        set_chunks.append(chunk[np.flatnonzero(bits)])
        unset_values = chunk[np.flatnonzero(~bits)]
        values[num_zeros : num_zeros + len(unset_values)] = unset_values
        num_zeros += len(unset_values)
    np.concatenate(set_chunks, out=values[num_zeros:])


def build_planes(ids: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Return the alphabet (most frequent id first) and packed bit planes (MSB first) of a non-empty sequence."""
    num_bins = int(ids.max()) + 1
    counts = sum(
        np.bincount(chunk, minlength=num_bins)
        for chunk in _split_chunks(ids, 8 * _CHUNK_SIZE)
    )
    alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    id_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet) - 1))
    id_to_code[alphabet] = np.arange(len(alphabet))
    codes = np.concatenate(list(map(id_to_code.take, _split_chunks(ids))))
    planes = []
    for shift in reversed(range((len(alphabet) - 1).bit_length())):
        bit_chunks = [chunk & (1 << shift) != 0 for chunk in _split_chunks(codes)]
        planes.append(
            b"".join(np.packbits(bits, bitorder="little") for bits in bit_chunks)
        )
        _stable_partition_by_bit(codes, bit_chunks)
    return alphabet, planes


class WaveletMatrix:
    """A sequence of ids that supports random access, counting and search without decoding."""

    def __init__(self, alphabet: np.ndarray, planes: Sequence[bytes], length: int):
        self.length = length
        self._alphabet = alphabet.astype(np.int64)
        self._planes = [BitPlane(plane, length) for plane in planes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the id at each position."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            bits = plane.at(positions)
            codes = codes << 1 | bits
            positions = plane.follow(positions, bits)
        return self._alphabet[codes]

    def count(
        self, ids: np.ndarray, start: int = 0, end: int | None = None
    ) -> np.ndarray:
        """Count the occurrences of each id in ``[start, end)``."""
        codes = self._nearest_codes(ids)
        counts = self._descend(
            codes, self.length if end is None else end
        ) - self._descend(codes, start)
        return np.where(self._alphabet[codes] == ids, counts, 0)

    def positions_of(self, token_id: int) -> np.ndarray:
        """Return all positions of ``token_id`` in ascending order."""
        ids = np.array([token_id])
        codes = self._nearest_codes(ids)
        positions = self._descend(codes, 0)[0] + np.arange(self.count(ids)[0])
        for shift, plane in enumerate(reversed(self._planes)):
            bit = bool(codes[0] >> shift & 1)
            positions = plane.select(bit, positions - plane.zeros * bit)
        return positions

    def decode(self) -> np.ndarray:
        """Decode the full sequence by mapping all positions to the bottom level, where equal ids are contiguous."""
        positions = np.arange(self.length, dtype=np.uint32)
        for plane in self._planes:
            _stable_partition_by_bit(positions, plane.runs())
        leaf_ids = self._alphabet[
            np.argsort(self._descend(np.arange(len(self._alphabet)), 0))
        ]
        ids = np.empty(self.length, np.min_scalar_type(leaf_ids.max()))
        ids[positions] = np.repeat(leaf_ids.astype(ids.dtype), self.count(leaf_ids))
        return ids

    def _nearest_codes(self, ids: np.ndarray) -> np.ndarray:
        """Look up the code for each id. Ids missing from the alphabet map to an arbitrary valid code."""
        order = np.argsort(self._alphabet)
        return order.take(
            np.searchsorted(self._alphabet, ids, sorter=order), mode="clip"
        )

    def _descend(self, codes: np.ndarray, position: int) -> np.ndarray:
        positions = np.full(len(codes), position, np.int64)
        for shift, plane in zip(
            reversed(range(len(self._planes))), self._planes, strict=True
        ):
            positions = plane.follow(positions, codes >> shift & 1)
        return positions
