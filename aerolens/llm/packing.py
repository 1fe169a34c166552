"""Packing tokenised documents into fixed-length sequences by harmonic classes.

A document is cut into full sequences and a remainder.  A piece of length l belongs to class
k = capacity // l and every sequence of class k holds exactly k pieces, so
workers fill their sequences without knowing of each other.  A remainder that would leave
much of its class's sequences empty is cut once more at the next reciprocal of the
capacity, which fills without padding.  Sequences a worker can't complete are
completed across workers, and the last few pieces are packed together largest first.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolens.llm.common import written

PIECE = "id long, start long, length long, ids_crc32 long, doc_tokens long"
# How byte-level tokenizers split a text before they join bytes.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


@lru_cache(maxsize=1)
def token_ids(path: str):
    """A function from a text to its token ids as little-endian 32-bit integers, ``path`` being a tokenizer's JSON file.

    The tokenizer must join pairs of bytes in a fixed order after splitting texts as ``SPLIT`` does; others
    raise ``ValueError``.  Marks such as an end of text that stand in a text are read as plain text.
    """
    with open(path, encoding="utf-8") as file:
        tokenizer = json.load(file)
    splits, model = tokenizer["pre_tokenizer"] or {}, tokenizer["model"]
    plain = splits.get("type") == "ByteLevel" and splits.get("use_regex", True) and not splits.get("add_prefix_space")
    if not plain or tokenizer["normalizer"] or model["type"] != "BPE" or model.get("ignore_merges"):
        raise ValueError(f"{path} is no plain byte-level tokenizer")
    # The vocabulary writes printable bytes as themselves and all others as the characters from U+0100 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    written_as = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    tokens = [*written_as, *("".join(pair) for pair in merges)]
    order = {bytes(map(written_as.__getitem__, token)): n for n, token in enumerate(tokens)}
    if len(order) < len(tokens):
        raise ValueError(f"{path} makes a token in several ways")
    numbers = np.array([model["vocab"][token] for token in tokens], dtype="<u4")
    encoder = tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=order, special_tokens={})
    return lambda text: numbers[encoder.encode_to_numpy(text)].tobytes()


def cuts(length: int, capacity: int, slack: float = 0.02) -> list[int]:
    """The lengths of a document's pieces in order.

    After the full sequences, a remainder is cut while its class would leave more than ``slack`` of a
    sequence empty; the piece cut off is the next smaller reciprocal of the capacity.
    """
    pieces = [capacity] * (length // capacity)
    rest = length % capacity
    while rest:
        fit = capacity // rest
        piece = rest if rest * fit >= (1 - slack) * capacity else capacity // (fit + 1)
        pieces.append(piece)
        rest -= piece
    return pieces


def tokenize_pieces(docs: DataFrame, key: str, text: str, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """The pieces (id, start, length, ids_crc32, doc_tokens) of every document with ``end_id`` at its end."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_ids(tokenizer)
        end = np.array([end_id], dtype="<u4").tobytes()

        for batch in batches:
            rows = []
            for doc, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(body.as_py() or "") + end
                start, total = 0, len(ids) // 4
                for n in cuts(total, capacity):
                    rows.append((doc, start, n, zlib.crc32(ids[4 * start:4 * (start + n)]), total))
                    start += n
            names = [part.split()[0] for part in PIECE.split(", ")]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(pieces, PIECE)


def _last_sequences(capacity: int):
    """Packs the few remaining pieces together, largest first, each where it first fits."""
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "id", "start"], ascending=[False, True, True], ignore_index=True)
        room: list[int] = []
        placed = []
        for n in rows["length"]:
            at = next((i for i, r in enumerate(room) if r >= n), len(room))
            if at == len(room):
                room.append(capacity)
            placed.append((at, capacity - room[at]))
            room[at] -= n
        rows["bin"], rows["offset"] = [b for b, _ in placed], [o for _, o in placed]
        return rows
    return pack


def pack(pieces: DataFrame, capacity: int, workers: int) -> DataFrame:
    """Adds sequence_id and offset to pieces (id, start, length, ...), gapless from 0 in each sequence."""
    pieces = pieces.withColumn("class", F.expr(f"{capacity} div length"))
    placed, names = None, [*pieces.columns]
    for turn, spread in enumerate((workers, 1)):
        # The hash sends a document's pieces to many workers, so no class or document burdens one.
        own = Window.partitionBy("class", "worker")
        rows = (pieces.withColumn("worker", F.pmod(F.xxhash64("id", "start"), F.lit(spread)))
                .withColumn("nth", F.row_number().over(own.orderBy("id", "start", "ids_crc32")) - 1)
                .withColumn("n", F.count("*").over(own))
                .withColumn("bin", F.expr("nth div class")))
        full = F.expr("nth < n - n % class")
        before = Window.partitionBy("class", "worker", "bin").orderBy("nth").rowsBetween(Window.unboundedPreceding, -1)
        rows = written(rows.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
                       .withColumn("full", full), "packed")
        number = F.expr(f"(bin * {(capacity + 1) * workers} + class * {workers} + worker) * 3 + {turn}")
        done = rows.where("full").select(*names, number.alias("sequence_id"), "offset")
        placed = done if placed is None else placed.unionByName(done)
        pieces = rows.where("NOT full").select(names)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema) + ", bin long, offset long"
    last = pieces.groupBy(F.expr("class * 0")).applyInPandas(_last_sequences(capacity), schema)
    return placed.unionByName(last.select(*names, F.expr("bin * 3 + 2").alias("sequence_id"), "offset")).drop("class")


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = 2048,
                   end_id: int = 1) -> DataFrame:
    """Every token of every document in exactly one piece, and the pieces' places in the sequences.

    Returns (key, start, length, ids_crc32, doc_tokens, sequence_id, offset).  A null text is
    packed as an empty one, its end token alone.
    """
    workers = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = tokenize_pieces(docs, key, text, tokenizer, capacity, end_id)
    return pack(pieces, capacity, workers).withColumnRenamed("id", key)
