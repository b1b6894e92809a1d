"""Packing documents into training sequences of a fixed number of tokens.

Documents are dealt into packs of bounded size, and each pack is packed by best-fit
decreasing. Dual feasible functions give a number of sequences that no packing can go
below: a pack that reaches it is done. The others exchange the documents of their
unfilled sequences and are packed again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.llm.tables import send_small_batches, written
from creditlake.llm.tokens import default_tokenizer, encoder_of
from creditlake.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
PACK_PIECES = 10_000
ROUNDS = 4
PIECE_COLUMNS = "piece int, start long, length long, ids_crc32 long"


def cut(ids: bytes, capacity: int) -> Iterator[tuple[int, int, int, int]]:
    """Piece number, start, length and CRC-32 of a document's pieces; only the first may be shorter."""
    total = len(ids) // 4
    start, piece = 0, 0
    while start < total:
        length = (total - start) % capacity or capacity
        yield piece, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)])
        start, piece = start + length, piece + 1


def token_pieces(docs: DataFrame, id_col: str, text_col: str, tokenizer_path: str, capacity: int) -> DataFrame:
    """The id and the pieces of every document, each text followed by the end-of-text id."""
    spark = docs.sparkSession
    send_small_batches(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        model = spark.sparkContext.broadcast(file.read())
    end = np.array([END_OF_TEXT], "<u4").tobytes()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = encoder_of(model.value)
        for batch in batches:
            rows = [
                (row, *piece)
                for row, text in enumerate(batch["text"])
                for piece in cut(encoder.ids(text) + end, capacity)
            ]
            out = pd.DataFrame(rows, columns=["row", "piece", "start", "length", "ids_crc32"])
            yield out.assign(id=batch["id"].to_numpy()[out.pop("row")])

    source = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    return source.mapInPandas(pieces, f"id {source.schema['id'].dataType.simpleString()}, {PIECE_COLUMNS}")


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: each piece's bin and offset, and the room left in each bin."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    room: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r is set while a bin has r tokens of room
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        if fitting := open_rooms >> length:
            left = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[left].pop()
            if not by_room[left]:
                open_rooms ^= 1 << left
        else:
            chosen, left = len(room), capacity
            room.append(capacity)
        bins[i], offsets[i] = chosen, capacity - left
        room[chosen] = left - length
        if left > length:
            by_room[left - length].append(chosen)
            open_rooms |= 1 << (left - length)
    return bins, offsets, np.array(room, np.int64)


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing can go below, the best over two families of
    dual feasible functions: one rounds large pieces up and drops small ones, the other
    rounds every piece down to a multiple of 1/k."""
    count = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    number, tokens = np.append(0, np.cumsum(count)), np.append(0, np.cumsum(count * size))
    small = np.arange(capacity // 2 + 1)  # sizes below this one are dropped
    large = number[-1] - number[capacity - small + 1]
    middle = tokens[capacity - small + 1] - tokens[small]
    best = int((-(-(large * capacity + middle) // capacity)).max())
    for k in range(1, 30):
        scaled = size * (k + 1)
        value = np.where(scaled % capacity == 0, size * k, scaled // capacity * capacity)
        best = max(best, -(-int((count * value).sum()) // (k * capacity)))
    return best


def _packed(pieces: DataFrame, capacity: int, pack_pieces: int, turn: int) -> DataFrame:
    """``pieces`` with sequence_id, offset and ``loose``: the piece lies in an unfilled
    sequence of a pack that uses more sequences than its bound."""
    packs = max(1, -(-pieces.count() // pack_pieces))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy()
        bins, offsets, room = best_fit(lengths, capacity)
        gap = len(room) > fewest_bins(lengths, capacity)
        first = (turn << 58) + (int(group["pack"].iloc[0]) << 20)
        return group.assign(sequence_id=first + bins, offset=offsets, loose=gap & (room[bins] > 0)).drop(columns="pack")

    dealt = pieces.withColumn("pack", F.pmod(F.xxhash64("row", F.lit(turn)), F.lit(packs)))
    kind = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("pack").applyInPandas(pack, f"{kind}, sequence_id long, offset long, loose boolean")


def _sequences(packed: DataFrame) -> int:
    return packed.select("sequence_id").distinct().count()


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = SEQUENCE_TOKENS,
    pack_pieces: int = PACK_PIECES,
    rounds: int = ROUNDS,
) -> DataFrame:
    """One row per piece: id, piece, start, length, ids_crc32, sequence_id and offset.

    A document's text is followed by one end-of-text id; only documents longer than
    ``capacity`` are cut. Null and empty texts give the end-of-text id alone. Rows that
    repeat, or have no id, are packed like any other. Sequences are filled from offset
    0 without gaps. ``tokenizer_path`` defaults to the byte-level file in TOKENIZER_DIR.
    """
    pieces = token_pieces(docs, id_col, text_col, tokenizer_path or default_tokenizer(), capacity)
    pieces = written(pieces.withColumn("row", F.monotonically_increasing_id()), "token-pieces")
    settled: list[DataFrame] = []
    for turn in range(rounds):
        packed = written(_packed(pieces, capacity, pack_pieces, turn), "packed")
        if settled and _sequences(packed) >= _sequences(loose):
            break  # the exchange saved nothing, so the packing before it stands
        settled.append(packed.where("not loose"))
        loose = packed.where("loose")
        if _sequences(loose) < 2:
            break
        pieces = loose.select(*pieces.columns)
    return reduce(DataFrame.union, settled, loose).select(
        F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))
