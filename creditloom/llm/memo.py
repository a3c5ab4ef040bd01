"""A bounded per-worker cache of results computed from pre-tokens."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from creditloom.llm.words import TokenizedTexts, flatten_to_bytes, hash_strings

# A full cache uses about 64 bytes per entry.
MAX_ENTRIES = 2**20


class MemoCache:
    """Caches the binary results of ``compute`` in flat arrays, evicting all entries when full.

    Lookups also compare the stored key, so a hash collision never returns a wrong result.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_entries: int = MAX_ENTRIES
    ):
        self._compute = compute
        self._slots = np.zeros(4 * max_entries, np.int32)
        self._keys = _StringPool(max_entries, 16)
        self._results = _StringPool(max_entries, 24)

    def results(self, keys: pa.Array) -> pa.Array:
        """Return the results for distinct, non-empty ``keys``, computing only the cache misses."""
        slots = hash_strings(keys) % np.uint64(len(self._slots))
        entries = self._slots[slots]
        is_hit = np.asarray(pc.equal(self._keys.take(entries), keys))
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        chunks = [self._results.take(entries[hits])]
        if len(misses):
            chunks.append(self._compute(keys.take(misses)).cast(pa.binary()))
            self._remember(slots[misses], keys.take(misses), chunks[-1])
        indices = (
            np.where(is_hit, np.cumsum(is_hit), len(hits) + np.cumsum(~is_hit)) - 1
        )
        return pa.concat_arrays(chunks).take(indices)

    def joined(
        self, words: TokenizedTexts, dtype: np.dtype
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all words' results as one flat ``dtype`` array, and each text's offsets in it."""
        data, word_offsets = flatten_to_bytes(
            self.results(words.distinct).take(words.numbers)
        )
        return data.view(dtype), word_offsets[words.bounds] // dtype.itemsize

    def _remember(self, slots: np.ndarray, keys: pa.Array, results: pa.Array) -> None:
        if self._keys.has_room(keys) and self._results.has_room(results):
            self._slots[slots] = self._keys.count + np.arange(len(keys))
            self._keys.extend(keys)
            self._results.extend(results)
        else:
            self._slots[:] = 0
            self._keys.count = self._results.count = 1


class _StringPool:
    """A fixed-capacity pool of binary strings. Entry 0 is an empty sentinel for unused slots."""

    def __init__(self, max_entries: int, bytes_per_entry: int):
        self._content = np.empty(max_entries * bytes_per_entry, np.uint8)
        self._bounds = np.zeros(max_entries + 1, np.int32)
        self.count = 1

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._content)]
        return pa.Array.from_buffers(pa.binary(), self.count, buffers).take(indices)

    def has_room(self, strings: pa.Array) -> bool:
        free_bytes = len(self._content) - self._bounds[self.count]
        return (
            self.count + len(strings) < len(self._bounds)
            and strings.nbytes <= free_bytes
        )

    def extend(self, strings: pa.Array) -> None:
        (data, offsets), used_bytes = (
            flatten_to_bytes(strings),
            self._bounds[self.count],
        )
        self._content[used_bytes : used_bytes + len(data)] = data
        self._bounds[self.count : self.count + len(offsets)] = used_bytes + offsets
        self.count += len(strings)
