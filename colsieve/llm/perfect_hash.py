"""Minimal perfect hashing for a fixed set of byte strings, using hash-and-displace.

See Belazzougui, Botelho and Dietzfelbinger, "Hash, Displace, and Compress" (2009).
"""

from __future__ import annotations

from collections.abc import Collection
from itertools import count

from xxhash import xxh3_64_intdigest


class PerfectHash:
    """Map n distinct keys to unique slots in [0, n). Unknown keys also map to one of these slots.

    Keys are hashed into buckets, which are processed largest first. Each bucket stores the first
    seed that maps its keys to distinct free slots. A single-key bucket stores its slot directly,
    encoded as a negative number.
    """

    def __init__(self, keys: Collection[bytes]):
        if not keys or len(set(keys)) < len(keys):
            raise ValueError("a perfect hash needs at least one key, and no key twice")
        self._size = size = len(keys)
        buckets: dict[int, list[bytes]] = {}
        for key in keys:
            buckets.setdefault(xxh3_64_intdigest(key) % size, []).append(key)

        self._seeds = [0] * size
        free_slots = set(range(size))
        for bucket, bucket_keys in sorted(
            buckets.items(), key=lambda item: -len(item[1])
        ):
            if len(bucket_keys) == 1:
                self._seeds[bucket] = ~free_slots.pop()
                continue
            for seed in count(1):
                slots = {xxh3_64_intdigest(key, seed) % size for key in bucket_keys}
                if len(slots) == len(bucket_keys) and slots <= free_slots:
                    self._seeds[bucket] = seed
                    free_slots -= slots
                    break

    def slot(self, key: bytes) -> int:
        seed = self._seeds[xxh3_64_intdigest(key) % self._size]
        return ~seed if seed < 0 else xxh3_64_intdigest(key, seed) % self._size
