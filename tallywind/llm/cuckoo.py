"""A cuckoo filter (Fan et al., 2014) and an exact-match content index built on it."""

from array import array
from collections.abc import Iterable
from dataclasses import dataclass

SLOTS_PER_BUCKET = 4
MAX_KICKS = 200
EMPTY_SLOT = 0
# Python memory overhead per entry, excluding its content.
ENTRY_BYTES = 300


class CuckooFilter:
    """A cuckoo filter that stores 16-bit fingerprints of digests.

    Each fingerprint goes in one of two candidate buckets of ``SLOTS_PER_BUCKET`` slots. There are
    no false negatives, and the false positive rate is about 1 in 8,000.
    """

    def __init__(self, buckets: int):
        if buckets < 1 or buckets & (buckets - 1):
            raise ValueError("the number of buckets must be a power of two")
        self.buckets = buckets
        self._slots = array("H", [EMPTY_SLOT]) * (SLOTS_PER_BUCKET * buckets)

    def __contains__(self, digest: bytes) -> bool:
        fingerprint, bucket_ids = self._locate(digest)
        return any(
            fingerprint
            in self._slots[
                bucket_id * SLOTS_PER_BUCKET : (bucket_id + 1) * SLOTS_PER_BUCKET
            ]
            for bucket_id in bucket_ids
        )

    def add(self, digest: bytes) -> bool:
        """Add a digest. Return False on overflow, which loses a fingerprint and needs a rebuild."""
        fingerprint, bucket_ids = self._locate(digest)
        for kick in range(MAX_KICKS):
            if self._replace(bucket_ids, EMPTY_SLOT, fingerprint):
                return True
            slot = (
                bucket_ids[0] * SLOTS_PER_BUCKET
                + (fingerprint + kick) % SLOTS_PER_BUCKET
            )
            fingerprint, self._slots[slot] = self._slots[slot], fingerprint
            bucket_ids = (self._other_home(bucket_ids[0], fingerprint),)
        return False

    def remove(self, digest: bytes) -> None:
        """Remove a previously added digest."""
        fingerprint, bucket_ids = self._locate(digest)
        if not self._replace(bucket_ids, fingerprint, EMPTY_SLOT):
            raise KeyError(digest)

    def _locate(self, digest: bytes) -> tuple[int, tuple[int, int]]:
        # The leading bytes of a digest determine its shard, so they barely vary within one filter.
        bits = int.from_bytes(digest[-8:], "big")
        fingerprint = (bits >> 48) or 1
        bucket_id = bits % self.buckets
        return fingerprint, (bucket_id, self._other_home(bucket_id, fingerprint))

    def _other_home(self, bucket_id: int, fingerprint: int) -> int:
        return (bucket_id ^ (fingerprint * 0x9E3779B1 >> 8)) % self.buckets

    def _replace(self, bucket_ids: Iterable[int], old: int, new: int) -> bool:
        for bucket_id in bucket_ids:
            for slot in range(
                bucket_id * SLOTS_PER_BUCKET, (bucket_id + 1) * SLOTS_PER_BUCKET
            ):
                if self._slots[slot] == old:
                    self._slots[slot] = new
                    return True
        return False


@dataclass(slots=True)
class _Entry:
    content: bytes
    owner: int
    was_hit: bool = False


class ContentIndex:
    """An index from cached content to its owner, the first id it was inserted with.

    The cuckoo filter rules out unseen digests. Hits are verified against the contents stored under
    the digest. On overflow, a larger filter is rebuilt from the stored digests.
    """

    def __init__(self, buckets: int = 64):
        self.filter = CuckooFilter(buckets)
        self.bytes_held = 0
        self._stored: dict[bytes, list[_Entry]] = {}

    def __len__(self) -> int:
        return len(self._stored)

    def claim(self, digest: bytes, content: bytes, owner: int) -> int:
        """Return the owner of ``content``, inserting it under ``owner`` if it is not cached."""
        entries = self._stored.get(digest, []) if digest in self.filter else []
        for entry in entries:
            if entry.content == content:
                entry.was_hit = True
                return entry.owner
        self._stored[digest] = [*entries, _Entry(content, owner)]
        self.bytes_held += len(content) + ENTRY_BYTES
        if not entries and not self.filter.add(digest):
            self._grow()
        return owner

    def delete(self, digest: bytes) -> None:
        """Remove a cached digest and its contents."""
        entries = self._stored.pop(digest)
        self.bytes_held -= sum(len(entry.content) + ENTRY_BYTES for entry in entries)
        self.filter.remove(digest)

    def shrink(self, max_bytes: int) -> None:
        """Evict down to ``max_bytes``, oldest first; entries hit since the last call go last."""
        for digest in sorted(
            self._stored, key=lambda digest: self._stored[digest][0].was_hit
        ):
            if self.bytes_held > max_bytes:
                self.delete(digest)
            else:
                self._stored[digest][0].was_hit = False

    def _grow(self) -> None:
        self.filter = CuckooFilter(2 * self.filter.buckets)
        if not all(map(self.filter.add, self._stored)):
            self._grow()
