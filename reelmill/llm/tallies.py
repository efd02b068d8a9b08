"""Aggregation over tables of hashed keys and integer values that are too large for one Spark row per key.

A table is hash-partitioned into buckets. Each row holds a *slice*: the sorted, delta-encoded keys from one
block of documents that fall in one bucket, along with their values. This takes about five bytes per key,
compared with thirty for one row per key.

The bucket count grows with the corpus, so an all-to-all shuffle would shrink slices to single keys. Above 512 blocks,
keys are therefore shuffled in multiple stages (*hops*): a group of blocks (``team``) sends its slices to a coarse
bucket, which merges them and writes to finer buckets as if it were one block. Results (``ANSWERS``) are routed back
along the same path. At any scale, a slice has thousands of keys, a task holds about one block's worth of keys, and
even the hottest key reaches a task at most 512 times.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from reelmill.llm.arrays import run_lengths, run_start_mask

HOP_BITS = 9

SLICES = "bucket BIGINT, block INT, keys BINARY, values BINARY"
ANSWERS = "bucket BIGINT, block INT, values BINARY"
TOTALS = "bucket BIGINT, keys BINARY, values BINARY"

ARROW_TYPES = {
    "bucket": pa.int64(),
    "block": pa.int32(),
    "keys": pa.binary(),
    "values": pa.binary(),
}


@dataclass(frozen=True)
class KeySpace:
    """Layout of a key, taken from the high bits of a 64-bit hash: a bucket ID, then a fingerprint within the bucket.

    The bucket count grows with the corpus while bucket size does not, so the collision probability stays bounded.
    ``hops`` holds the cumulative number of bucket ID bits that keys are partitioned by after each hop.
    """

    hops: tuple[int, ...]
    key_bits: int

    @classmethod
    def for_blocks(cls, block_count: int, fingerprint_bits: int = 64) -> "KeySpace":
        """Create a key space with at least as many buckets as blocks, so a bucket has no more keys than a block."""
        bucket_bits = (block_count - 1).bit_length()
        hop_count = max(1, math.ceil(bucket_bits / HOP_BITS))
        hops = tuple(bucket_bits * hop // hop_count for hop in range(1, hop_count + 1))
        return cls(hops, min(bucket_bits + fingerprint_bits, 64))

    def width(self, hop: int) -> int:
        """Return the number of bucket ID bits a hop adds. Its fan-out and fan-in are both ``2**width``."""
        return self.hops[hop] - (self.hops[hop - 1] if hop else 0)

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Truncate each hash to its top ``key_bits`` bits."""
        return hashes >> (64 - self.key_bits)

    def slices(
        self,
        block: int,
        keys: np.ndarray,
        values: np.ndarray,
        table: int = 0,
        hop: int = 0,
    ) -> pa.Table:
        """Partition a block's distinct, sorted keys and their values into ``SLICES`` rows. Buckets are per table."""
        buckets = (keys >> (self.key_bits - self.hops[hop])).astype(np.int64) + (
            table << self.hops[hop]
        )
        bucket_starts = np.flatnonzero(run_start_mask(buckets))
        bucket_slices = [
            slice(*bounds) for bounds in pairwise([*bucket_starts, len(keys)])
        ]
        return _rows(
            bucket=buckets[bucket_starts],
            block=[block] * len(bucket_slices),
            keys=[_pack_keys(keys[bucket_slice]) for bucket_slice in bucket_slices],
            values=[_pack(values[bucket_slice]) for bucket_slice in bucket_slices],
        )

    def counted_slices(
        self, block: int, hashes: np.ndarray, table: int = 0
    ) -> pa.Table:
        """Convert hashes to keys and return each key's occurrence count as ``SLICES`` rows."""
        keys = np.sort(self.keys(hashes))
        is_first = run_start_mask(keys)
        return self.slices(block, keys[is_first], run_lengths(is_first), table)

    def answered(self, results: pa.Table, table: int = 0) -> np.ndarray:
        """Decode a block's ``ANSWERS`` rows into one value per distinct key, in ascending key order."""
        table_results = results.filter(
            results["bucket"].to_numpy() >> self.hops[0] == table
        ).sort_by("bucket")
        return np.concatenate([np.empty(0, np.int64), *_unpack_values(table_results)])


class KeyOccurrences:
    """A group-by index over an array of keys. ``by_key`` is a stable argsort, so equal keys keep their input order."""

    def __init__(self, keys: np.ndarray):
        self.by_key = np.argsort(keys, kind="stable")
        sorted_keys = keys.take(self.by_key)
        self.is_first = run_start_mask(sorted_keys)
        self.distinct = sorted_keys[self.is_first]

    def reduce(self, values: np.ndarray, combine: np.ufunc) -> np.ndarray:
        """Aggregate per-occurrence values into one value per distinct key."""
        return combine.reduceat(values.take(self.by_key), np.flatnonzero(self.is_first))

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Expand per-key values to one value per occurrence, in input order."""
        return self.unsorted(np.repeat(values, run_lengths(self.is_first)))

    def unsorted(self, values: np.ndarray) -> np.ndarray:
        """Restore values from ``by_key`` order to input order."""
        restored = np.empty_like(values)
        restored[self.by_key] = values
        return restored


class BucketedAggregation:
    """An aggregation that shuffles all blocks' ``SLICES`` by bucket. ``combine`` merges the values of equal keys."""

    def __init__(self, slices: DataFrame, key_space: KeySpace, combine: np.ufunc):
        self._space, self._combine = key_space, combine
        self._received = [self._by_team(slices, 0)]
        for hop in range(1, len(key_space.hops)):
            self._received.append(self._by_team(self._relay(hop), hop))

    def totals(self, at_least: int = 1) -> DataFrame:
        """Return one ``TOTALS`` row per bucket with its keys and their totals, omitting totals below ``at_least``."""
        combine = self._combine

        def aggregate_bucket(bucket: pa.Table) -> pa.Table:
            bucket_keys = _BucketKeys(bucket)
            values = bucket_keys.combined(combine)
            meets_threshold = values >= at_least
            keys = _pack_keys(bucket_keys.distinct[meets_threshold])
            return _rows(
                bucket=[bucket["bucket"][0].as_py()],
                keys=[keys],
                values=[_pack(values[meets_threshold])],
            )

        return self._received[-1].applyInArrow(aggregate_bucket, TOTALS)

    def answers(self) -> DataFrame:
        """Return ``ANSWERS`` rows that map each block's keys to their values aggregated across all blocks."""
        combine = self._combine

        def aggregate_bucket(bucket: pa.Table) -> pa.Table:
            bucket_keys = _BucketKeys(bucket)
            return bucket_keys.answers(bucket_keys.combined(combine))

        return self._to_blocks(
            self._received[-1].applyInArrow(aggregate_bucket, ANSWERS)
        )

    def join(self, totals: DataFrame, block_count: int) -> DataFrame:
        """Left join each bucket to ``totals`` by key. Return ``ANSWERS`` rows with each key's total, or 0 if unmatched.

        If ``totals`` comes from a smaller corpus than these blocks, it is replicated to each group of blocks.
        """

        def look_up_totals(probe_slices: pa.Table, bucket_totals: pa.Table) -> pa.Table:
            keys = np.concatenate(
                [
                    *_unpack_keys(bucket_totals),
                    np.array([np.iinfo(np.uint64).max], np.uint64),
                ]
            )
            values = np.concatenate([*_unpack_values(bucket_totals), [0]])
            results = []
            for probe_keys in _unpack_keys(probe_slices):
                indices = np.searchsorted(keys, probe_keys)
                results.append(
                    _pack(np.where(keys[indices] == probe_keys, values[indices], 0))
                )
            return _rows(
                bucket=probe_slices["bucket"].to_numpy(),
                block=probe_slices["block"].to_numpy(),
                values=results,
            )

        group_ids = F.sequence(
            F.lit(0), F.lit((block_count - 1) >> self._space.hops[-1])
        )
        replicated_totals = totals.withColumn("team", F.explode(group_ids)).groupBy(
            "bucket", "team"
        )
        return self._to_blocks(
            self._received[-1]
            .cogroup(replicated_totals)
            .applyInArrow(look_up_totals, ANSWERS)
        )

    def _by_team(self, slices: DataFrame, hop: int) -> GroupedData:
        return slices.withColumn(
            "team", F.shiftright("block", self._space.width(hop))
        ).groupBy("bucket", "team")

    def _relay(self, hop: int) -> DataFrame:
        key_space, combine = self._space, self._combine

        def merge_and_repartition(bucket: pa.Table) -> pa.Table:
            keys = _BucketKeys(bucket)
            table = bucket["bucket"][0].as_py() >> key_space.hops[hop - 1]
            return key_space.slices(
                bucket["team"][0].as_py(),
                keys.distinct,
                keys.combined(combine),
                table,
                hop,
            )

        return self._received[hop - 1].applyInArrow(merge_and_repartition, SLICES)

    def _to_blocks(self, results: DataFrame) -> DataFrame:
        def route_to_senders(bucket: pa.Table, child_results: pa.Table) -> pa.Table:
            return _BucketKeys(bucket).answers(
                np.concatenate(list(_unpack_values(child_results.sort_by("finer"))))
            )

        for hop in reversed(range(1, len(self._space.hops))):
            parent_bucket = F.shiftright("bucket", self._space.width(hop)).alias(
                "bucket"
            )
            rekeyed = results.select(
                parent_bucket,
                F.col("block").alias("team"),
                F.col("bucket").alias("finer"),
                "values",
            )
            cogrouped = self._received[hop - 1].cogroup(
                rekeyed.groupBy("bucket", "team")
            )
            results = cogrouped.applyInArrow(route_to_senders, ANSWERS)
        return results


class _BucketKeys(KeyOccurrences):
    """A group-by index over the keys of all slices shuffled to one bucket."""

    def __init__(self, slices: pa.Table):
        keys = list(_unpack_keys(slices))
        super().__init__(np.concatenate(keys))
        self.slices = slices
        self.cuts = np.cumsum([len(slice_keys) for slice_keys in keys])[:-1]

    def combined(self, combine: np.ufunc) -> np.ndarray:
        """Aggregate the values of each distinct key with ``combine``."""
        return self.reduce(np.concatenate(list(_unpack_values(self.slices))), combine)

    def answers(self, values: np.ndarray) -> pa.Table:
        """Build one ``ANSWERS`` row per slice, given one value per distinct key."""
        packed = [
            _pack(slice_values)
            for slice_values in np.split(self.spread(values), self.cuts)
        ]
        return _rows(
            bucket=self.slices["bucket"].to_numpy(),
            block=self.slices["block"].to_numpy(),
            values=packed,
        )


def _rows(**columns) -> pa.Table:
    return pa.table(
        {name: pa.array(values, ARROW_TYPES[name]) for name, values in columns.items()}
    )


def _pack(numbers: np.ndarray) -> bytes:
    """Encode 64-bit integers as a byte-width header and zstd-compressed byte planes, least significant first."""
    unsigned = np.ascontiguousarray(numbers).view("<u8")
    width = max(1, (int(unsigned.max(initial=0)).bit_length() + 7) // 8)
    stream = zstandard.ZstdCompressor(level=1).compressobj(width * len(numbers))
    planes = unsigned.view(np.uint8).reshape(-1, 8).T[:width]
    compressed = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([bytes([width]), *compressed, stream.flush()])


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    numbers = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        numbers[:, byte_index] = plane
    return numbers.view("<i8").ravel()


def _pack_keys(keys: np.ndarray) -> bytes:
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_keys(rows: pa.Table) -> Iterator[np.ndarray]:
    return (
        np.cumsum(_unpack(packed.as_py()).view(np.uint64)) for packed in rows["keys"]
    )


def _unpack_values(rows: pa.Table) -> Iterator[np.ndarray]:
    return (_unpack(packed.as_py()) for packed in rows["values"])
