"""Batched Spark shuffles for records too small and numerous to be individual rows, such as one per word of a corpus.

Each task splits its input into blocks and serialises a block's records for each bucket into one binary packet. Spark
shuffles the packets by bucket, then shuffles any responses back by source block (``origin``). The context that a block
needs to process its responses is pickled and shuffled with them, in chunks of ``LUGGAGE_PACKET_BYTES``. A retried task
must produce the same blocks, so the input order must be deterministic: sorted within partitions, or read directly from
files.
"""

from __future__ import annotations

import math
import pickle
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import count, pairwise
from operator import attrgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData, SparkSession

from arealis.llm.documents import Columns, ddl_to_arrow_schema
from arealis.llm.kernels.arrays import sizes_to_bounds, run_bounds
from arealis.llm.kernels.text import TextBatch
from arealis.llm.staging import get_shuffle_partitions

BLOCK_BYTES = 12 << 20
LUGGAGE_PACKET_BYTES = 256 << 10
BUCKET_RECORDS = 1_000_000
PACKET_SCHEMA = "bucket int, origin long, payload binary"

Batches = Iterator[pa.RecordBatch]


def choose_bucket_count(spark: SparkSession, n_records: float) -> int:
    """Return a multiple of the shuffle partition count that keeps the average bucket within ``BUCKET_RECORDS``."""
    n_partitions = get_shuffle_partitions(spark)
    return n_partitions * max(math.ceil(n_records / BUCKET_RECORDS / n_partitions), 1)


def group_into_blocks(
    parts: Iterable[Any], size: Callable[[Any], int] = attrgetter("nbytes")
) -> Iterator[list[Any]]:
    """Group consecutive parts into blocks of about ``BLOCK_BYTES``."""
    block, n_bytes = [], 0
    for part in parts:
        block.append(part)
        n_bytes += size(part)
        if n_bytes >= BLOCK_BYTES:
            yield block
            block, n_bytes = [], 0
    if block:
        yield block


def reduce_buckets(
    df: DataFrame,
    map_fn: Callable[[Batches], Iterator[tuple[np.ndarray, np.ndarray]]],
    dtype: np.dtype,
    reduce_fn: Callable[[int, np.ndarray], Columns],
    ddl: str,
    n_buckets: int,
) -> DataFrame:
    """Shuffle records by bucket and reduce each bucket.

    ``map_fn`` yields ``(buckets, records)`` for each block. ``reduce_fn`` receives each bucket ID and its records, and
    is also called for empty buckets.
    """
    schema = ddl_to_arrow_schema(ddl)
    empty_packets = df.sparkSession.range(0, n_buckets, 1, 1).selectExpr(
        "int(id)", "0L", "binary('')"
    )

    def pack_blocks(batches: Batches) -> Batches:
        return (
            _partition_records(buckets, records, 0)
            for buckets, records in map_fn(batches)
        )

    def reduce_bucket(packets: pa.Table) -> pa.Table:
        return pa.table(
            reduce_fn(
                packets["bucket"][0].as_py(), _deserialise_records(packets, dtype)[0]
            ),
            schema=schema,
        )

    return _group_by_bucket(
        df.mapInArrow(pack_blocks, PACKET_SCHEMA).union(empty_packets)
    ).applyInArrow(reduce_bucket, ddl)


def filter_by_bucket(
    df: DataFrame,
    map_fn: Callable[[Batches], Iterator[tuple[np.ndarray, np.ndarray, Any]]],
    dtype: np.dtype,
    select_fn: Callable[[np.ndarray], np.ndarray],
    finalise_fn: Callable[[Any, np.ndarray], Columns],
    ddl: str,
) -> DataFrame:
    """Shuffle records by bucket, filter each bucket, and return the selected records to their source blocks.

    ``map_fn`` yields ``(buckets, records, context)`` for each block. ``select_fn`` receives all records in a bucket,
    may update them in place, and returns the ascending indices of those to keep. ``finalise_fn`` receives a block's
    context and its selected records.
    """

    def filter_bucket(packets: pa.Table) -> pa.Table:
        if packets["bucket"][0].as_py() < 0:
            return packets
        records, bounds = _deserialise_records(packets, dtype)
        selected = select_fn(records)
        bounds = np.searchsorted(selected, bounds)
        return packets.set_column(
            2, "payload", _serialise_records(records.take(selected), bounds)
        ).filter(np.diff(bounds) > 0)

    return _gather_by_origin(
        _group_by_bucket(_map_to_packets(df, map_fn)).applyInArrow(
            filter_bucket, PACKET_SCHEMA
        ),
        dtype,
        finalise_fn,
        ddl,
    )


def lookup_in_shards(
    df: DataFrame,
    request_fn: Callable[[Batches], Iterator[tuple[np.ndarray, np.ndarray, Any]]],
    dtypes: tuple[np.dtype, np.dtype],
    lookup_fn: Callable[[int, np.ndarray], np.ndarray],
    finalise_fn: Callable[[Any, np.ndarray], Columns],
    ddl: str,
) -> DataFrame:
    """Route lookup requests to the matching shards of a table, so that each task reads only a few shards.

    ``request_fn`` yields ``(shards, requests, context)`` for each block, and ``dtypes`` holds the request and response
    dtypes. ``lookup_fn`` receives one batch of a shard's requests at a time, which lets Spark split a skewed shard
    across tasks. ``finalise_fn`` receives a block's context and its responses in request order.
    """

    def emit_requests(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray, Any]]:
        return (
            (shards, requests, (_downcast_bucket_ids(shards), context))
            for shards, requests, context in request_fn(batches)
        )

    def serve_requests(batches: Batches) -> Batches:
        for batch in batches:
            for start, end in pairwise(run_bounds(batch["bucket"].to_numpy()).tolist()):
                packets = batch[start:end]
                if (shard := packets["bucket"][0].as_py()) >= 0:
                    requests, bounds = _deserialise_records(packets, dtypes[0])
                    responses = lookup_fn(shard, requests).astype(dtypes[1])
                    packets = packets.set_column(
                        2, "payload", _serialise_records(responses, bounds)
                    )
                yield packets

    def reorder_and_finalise(
        context: tuple[np.ndarray, Any], responses: np.ndarray
    ) -> Columns:
        ordered_responses = np.empty_like(responses)
        ordered_responses[np.argsort(context[0], kind="stable")] = responses
        return finalise_fn(context[1], ordered_responses)

    packets = (
        _map_to_packets(df, emit_requests)
        .hint("rebalance", "bucket")
        .sortWithinPartitions("bucket")
    )
    return _gather_by_origin(
        packets.mapInArrow(serve_requests, PACKET_SCHEMA),
        dtypes[1],
        reorder_and_finalise,
        ddl,
    )


def _map_to_packets(
    df: DataFrame,
    map_fn: Callable[[Batches], Iterator[tuple[np.ndarray, np.ndarray, Any]]],
) -> DataFrame:
    """Serialise each block's records and context into packets.

    The context is split into chunks, each with its own negative bucket ID, so that they spread evenly over partitions.
    """

    def pack_blocks(batches: Batches) -> Batches:
        for origin, (buckets, records, context) in zip(
            count(TaskContext.get().partitionId() << 32), map_fn(batches)
        ):
            yield _partition_records(buckets, records, origin)
            context_bytes = np.frombuffer(pickle.dumps(context), np.uint8)
            bounds = np.append(
                np.arange(0, len(context_bytes), LUGGAGE_PACKET_BYTES),
                len(context_bytes),
            )
            context_buckets = (
                np.arange(1 - len(bounds), 0) - zlib.crc32(origin.to_bytes(8)) // 4
            )
            yield _build_packet_batch(
                context_buckets, origin, _serialise_records(context_bytes, bounds)
            )

    return df.mapInArrow(pack_blocks, PACKET_SCHEMA)


def _group_by_bucket(packets: DataFrame) -> GroupedData:
    return packets.repartitionById(
        get_shuffle_partitions(packets.sparkSession), "bucket"
    ).groupBy("bucket")


def _gather_by_origin(
    packets: DataFrame,
    dtype: np.dtype,
    finalise_fn: Callable[[Any, np.ndarray], Columns],
    ddl: str,
) -> DataFrame:
    schema = ddl_to_arrow_schema(ddl)

    def finalise_block(block_packets: pa.Table) -> pa.Table:
        block_packets = block_packets.sort_by("bucket")
        n_context_chunks = np.searchsorted(block_packets["bucket"].to_numpy(), 0)
        context = pickle.loads(
            _deserialise_records(block_packets[:n_context_chunks], np.dtype(np.uint8))[
                0
            ]
        )
        return pa.table(
            finalise_fn(
                context,
                _deserialise_records(block_packets[n_context_chunks:], dtype)[0],
            ),
            schema=schema,
        )

    return packets.groupBy("origin").applyInArrow(finalise_block, ddl)


def _downcast_bucket_ids(buckets: np.ndarray) -> np.ndarray:
    """Cast to the smallest integer dtype that fits, since NumPy sorts integers of up to 16 bits in linear time."""
    return buckets.astype(np.min_scalar_type(buckets.max(initial=0)))


def _partition_records(
    buckets: np.ndarray, records: np.ndarray, origin: int
) -> pa.RecordBatch:
    buckets = _downcast_bucket_ids(buckets)
    order = np.argsort(buckets, kind="stable")
    bounds = run_bounds(buckets[order])
    return _build_packet_batch(
        buckets[order[bounds[:-1]]],
        origin,
        _serialise_records(records.take(order, axis=0), bounds),
    )


def _build_packet_batch(
    buckets: np.ndarray, origin: int, payloads: pa.Array
) -> pa.RecordBatch:
    origins = np.full(len(payloads), origin, np.int64)
    return pa.record_batch(
        {
            "bucket": pa.array(buckets, pa.int32()),
            "origin": origins,
            "payload": payloads,
        }
    )


def _serialise_records(records: np.ndarray, bounds: np.ndarray) -> pa.Array:
    offsets = (bounds * records[:1].nbytes).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(records.reshape(-1).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _deserialise_records(
    packets: pa.Table | pa.RecordBatch, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated records of ``packets`` and the offsets that delimit each packet's records."""
    payloads = pa.chunked_array(packets["payload"])
    buffer = bytearray().join(
        TextBatch.read(chunk).raw for chunk in payloads.chunks if len(chunk)
    )
    return np.frombuffer(buffer, dtype), sizes_to_bounds(
        pc.binary_length(payloads).to_numpy() // dtype.itemsize
    )
