"""Packing documents into training sequences of equal attention cost, without padding.

A piece of n tokens costs n for the layers' matrix products and a share of n * n for
attention. Every task packs the documents that it reads, some thousand sequences at a
time: the longest pieces first, each into the cheapest sequence that has room for it. A
piece is cut only when no sequence can take it whole, so every sequence is filled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.llm.tokens import encoder_of, word_tokenizer
from creditlake.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 1
#: Sequences that are packed together; more balance better and take more memory.
PACK_SEQUENCES = 2048
#: What attention adds to a token's cost for every token of its piece: 1/(6 * width) of a
#: transformer whose layers are 1,024 wide.
ATTENTION_COST = 1 / 6144
PIECES = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


def rooms_for(tokens: int, capacity: int) -> list[int]:
    """Lengths of sequences that hold ``tokens`` exactly: full ones, then powers of two for the rest."""
    full, rest = divmod(tokens, capacity)
    return [capacity] * full + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def balanced(lengths: list[int], capacity: int, attention_cost: float) -> Iterator[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of every piece of documents with ``lengths`` tokens.

    The pieces fill the sequences of ``rooms_for`` all their tokens.
    """
    rooms = rooms_for(sum(lengths), capacity)
    sizes = list(rooms)
    waiting: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    for document, length in enumerate(lengths):
        for start in range(0, length, capacity):
            waiting[min(capacity, length - start)].append((document, start))
    fitting: list[tuple[float, int]] = []  # sequences with room for the present length, the cheapest first
    narrow: list[list[tuple[float, int]]] = [[] for _ in range(capacity + 1)]  # the others by their room
    for sequence, room in enumerate(rooms):
        narrow[room].append((0.0, sequence))
    for length in range(capacity, 0, -1):
        for entry in narrow[length]:
            heappush(fitting, entry)
        narrow[length] = []
        while waiting[length]:
            document, start = waiting[length].pop()
            taken = length
            if fitting:
                cost, sequence = heappop(fitting)
            else:
                taken = next(room for room in range(length - 1, 0, -1) if narrow[room])
                cost, sequence = narrow[taken].pop()
                waiting[length - taken].append((document, start + taken))
            yield document, start, taken, sequence, sizes[sequence] - rooms[sequence]
            rooms[sequence] -= taken
            entry = (cost + taken + attention_cost * taken * taken, sequence)
            if rooms[sequence] >= length:
                heappush(fitting, entry)
            elif rooms[sequence]:
                narrow[rooms[sequence]].append(entry)


def pack_balanced(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = SEQUENCE_TOKENS,
    pack_sequences: int = PACK_SEQUENCES,
    attention_cost: float = ATTENTION_COST,
) -> DataFrame:
    """One row per piece: id, start, length, ids_crc32, doc_tokens, sequence_id and offset.

    A document's text is followed by one end-of-text id, and each of its ids lies in one
    piece. Sequences are filled from offset 0 without gaps up to ``capacity``, a power of
    two; the few shorter ones end at a smaller power of two, so none needs padding. Null
    and empty texts give the end-of-text id alone. Rows that repeat, or have no id, are
    packed like any other; an empty table gives no rows. Nothing is shuffled: a task holds
    the ids of ``pack_sequences`` sequences, or of one document that is longer.
    ``tokenizer_path`` defaults to the lower-case word tokenizer in TOKENIZER_DIR.
    """
    spark = docs.sparkSession
    with open(tokenizer_path or word_tokenizer(), encoding="utf-8") as file:
        model = spark.sparkContext.broadcast(file.read())
    end = np.array([END_OF_TEXT], "<u4").tobytes()

    def packed(names: list[pa.Array], ids: list[bytes], first: int) -> pa.RecordBatch:
        lengths = [len(x) // 4 for x in ids]
        rows = [
            (document, start, length, zlib.crc32(ids[document][4 * start : 4 * (start + length)]), lengths[document], first + sequence, offset)
            for document, start, length, sequence, offset in balanced(lengths, capacity, attention_cost)
        ]
        document, *columns = np.array(rows, np.int64).T
        return pa.RecordBatch.from_arrays([pa.concat_arrays(names).take(pa.array(document)), *map(pa.array, columns)], [id_col, *PIECES])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(model.value)
        first = TaskContext.get().partitionId() << 40
        names: list[pa.Array] = []
        ids: list[bytes] = []
        tokens = 0
        for batch in batches:
            begun = 0
            for row, text in enumerate(batch.column(1)):
                ids.append(encoder.ids(text.as_py()) + end)
                tokens += len(ids[-1]) // 4
                if tokens >= pack_sequences * capacity:
                    names.append(batch.column(0).slice(begun, row + 1 - begun))
                    yield packed(names, ids, first)
                    first += len(rooms_for(tokens, capacity))
                    begun, names, ids, tokens = row + 1, [], [], 0
            names.append(batch.column(0).slice(begun))
        if ids:
            yield packed(names, ids, first)

    source = docs.select(F.col(f"`{id_col}`"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")))
    kind = source.schema[0].dataType.simpleString()
    return source.mapInArrow(pack, f"`{id_col}` {kind}, " + ", ".join(f"{name} long" for name in PIECES))


def balanced_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2,048 tokens and like cost."""
    return pack_balanced(read_table(spark, data_dir, "documents"))
