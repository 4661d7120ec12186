"""Pack tokenized documents into training sequences of about equal compute cost.

With per-document attention masking, a piece of n tokens costs a * n + b * n * n, so sequences of
equal length can differ widely in compute time. Documents are placed greedily, longest first, each
into the lowest-cost sequence with enough remaining capacity.
"""

import heapq
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tripmill.llm.tasks import (
    Batches,
    chunk_by_size,
    map_batches,
    iter_rows,
    total_text_bytes,
    to_utf8_bytes,
)
from tripmill.llm.tokens import BYTES_PER_TOKEN_ID, encoder, token_ids_to_bytes

_INTEGER_COLUMNS = (
    "doc_id",
    "copy",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
)
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_COLUMNS), ("ids", pa.binary())]
)
_ROW_OVERHEAD_BYTES = 64
_ID_RANGE_PER_POOL = 1 << 32


@dataclass(frozen=True)
class AttentionCost:
    """Per-layer compute cost of a piece, relative to the dense-layer cost of one token.

    A layer of width d takes 24 d^2 n FLOPs for its dense layers and 4 d n^2 for attention, so the
    ratio of the coefficients is 1 / (6 d). The default assumes a width of 2048.
    """

    linear: float = 1.0
    quadratic: float = 1 / (6 * 2048)

    def of(self, num_tokens: int) -> float:
        """Return the cost of a piece with `num_tokens` tokens."""
        return self.linear * num_tokens + self.quadratic * num_tokens * num_tokens


class Placement(NamedTuple):
    """The position in a sequence of `length` tokens of a document, beginning at token `start`."""

    sequence: int
    offset: int
    document: int
    start: int
    length: int


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 4096,
    end_id: int = 2,
    cost: AttentionCost = AttentionCost(),
    pool_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize documents (`doc_id`, `text`), append `end_id` to each, and pack them into sequences.

    Returns one row per piece: `doc_id`, `copy`, `start` and `length` within the document's
    `doc_tokens`, `sequence_id` (unique, not consecutive), `offset` in that sequence, and `ids` as
    little-endian unsigned 32-bit integers. Other columns are ignored.

    Documents are hash-partitioned by id into pools of about `pool_bytes` of text. Each pool is
    packed independently and leaves less than one sequence of padding. The result doesn't depend on
    the input partitioning. A null or empty text yields only the end id, and a text longer than
    `capacity` fills whole sequences first. Duplicates are kept: `copy` numbers the rows of each id
    from 0, and is unique across rows with a null id. Ties go to the smaller id.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    texts = documents.select(col("doc_id").cast("bigint"), to_utf8_bytes("text"))
    num_pools = max(1, math.ceil(total_text_bytes(texts) / pool_bytes))
    pool_hash = xxhash64("doc_id", when(col("doc_id").isNull(), col("text")))
    shuffle_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    pooled = (
        texts.select(pmod(pool_hash, lit(num_pools)).alias("pool"), "doc_id", "text")
        .repartitionById(min(num_pools, shuffle_partitions), col("pool").cast("int"))
        .sortWithinPartitions("pool", "doc_id", "text")
    )
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    vocabulary = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    pack = partial(_pack_pools, vocabulary, capacity, end_id, cost, 2 * pool_bytes)
    return map_batches(pooled, pack, from_arrow_schema(_PIECE_SCHEMA))


def assemble_sequences(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Concatenate the pieces from `pack_documents` into `sequence_id`, `piece_lengths` and `ids`.

    Sequences are padded to `capacity` with token id 0, unless their token count is a power of two.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("tokens")
    )
    padded_tokens = when(bit_count("tokens") == 1, col("tokens")).otherwise(capacity)
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return sequences.select(
        "sequence_id",
        col("pieces.length").alias("piece_lengths"),
        rpad(ids, (padded_tokens * BYTES_PER_TOKEN_ID).cast("int"), lit(b"\0")).alias(
            "ids"
        ),
    )


def plan_balanced_placements(
    sizes: Sequence[int], capacity: int, cost: AttentionCost
) -> list[Placement]:
    """Assign documents of the given sizes to the minimum number of sequences, balancing cost.

    A document that fits in no sequence is split to fill the one with the most free space.
    """
    pieces = [
        (-min(capacity, size - start), document, start)
        for document, size in enumerate(sizes)
        for start in range(0, size, capacity)
    ]
    heapq.heapify(pieces)
    # Pieces are popped longest first, so a sequence stays pending until the current piece fits.
    # It then remains eligible for all later pieces and is prioritized by cost.
    pending = [
        (-capacity, 0.0, sequence)
        for sequence in range(math.ceil(sum(sizes) / capacity))
    ]
    eligible, placements = [], []
    while pieces:
        negative_length, document, start = heapq.heappop(pieces)
        length = -negative_length
        while pending and (-pending[0][0] >= length or not eligible):
            negative_free_space, load, sequence = heapq.heappop(pending)
            heapq.heappush(eligible, (load, sequence, -negative_free_space))
        load, sequence, free_space = heapq.heappop(eligible)
        if free_space < length:
            heapq.heappush(pieces, (free_space - length, document, start + free_space))
            length = free_space
        placements.append(
            Placement(sequence, capacity - free_space, document, start, length)
        )
        if free_space > length:
            heapq.heappush(
                pending, (length - free_space, load + cost.of(length), sequence)
            )
    return sorted(placements)


def _pack_pools(
    vocabulary: Broadcast,
    capacity: int,
    end_id: int,
    cost: AttentionCost,
    run_bytes: int,
    batches: Batches,
) -> Batches:
    encode = encoder(vocabulary.value)
    end_token = token_ids_to_bytes([end_id])
    for pool, rows in groupby(iter_rows(batches), itemgetter(0)):
        first_sequence_id, numbered_rows = (
            pool * _ID_RANGE_PER_POOL,
            _assign_copy_numbers(rows),
        )
        for chunk in chunk_by_size(
            numbered_rows, lambda row: len(row[2]) + _ROW_OVERHEAD_BYTES, run_bytes
        ):
            ids = [
                encoded + end_token
                for encoded in encode([text for _, _, text in chunk])
            ]
            sizes = [len(encoded) // BYTES_PER_TOKEN_ID for encoded in ids]
            pieces = [
                (
                    *chunk[document][:2],
                    start,
                    length,
                    sizes[document],
                    first_sequence_id + sequence,
                    offset,
                    ids[document][
                        start
                        * BYTES_PER_TOKEN_ID : (start + length)
                        * BYTES_PER_TOKEN_ID
                    ],
                )
                for sequence, offset, document, start, length in plan_balanced_placements(
                    sizes, capacity, cost
                )
            ]
            first_sequence_id += math.ceil(sum(sizes) / capacity)
            yield pa.record_batch(list(zip(*pieces)), schema=_PIECE_SCHEMA)
            del chunk, ids, pieces


def _assign_copy_numbers(
    rows: Iterable[tuple],
) -> Iterator[tuple[int | None, int, bytes]]:
    for doc_id, doc_rows in groupby(rows, itemgetter(1)):
        for copy, (pool, _, text) in enumerate(doc_rows):
            yield doc_id, copy + (
                pool * _ID_RANGE_PER_POOL if doc_id is None else 0
            ), text
