"""Pack tokenized documents into fixed-length sequences by the sum-of-squares rule.

Each document goes to the open sequence for which the sum over residual gaps of (number of open
sequences with that gap) squared becomes smallest, which keeps a variety of gaps at hand for
what follows. Long documents come first; a new sequence is opened only if none has room.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = PIECES + ", sequence_id long, offset long"
DOCS_PER_GROUP = 50_000
END_OF_TEXT = "<|endoftext|>"  # the token that follows the ranks of the vocabulary
# The split of byte-level BPE vocabularies: letters, digits, contractions, other signs, white space.
SPLIT = regex.compile(r" ?\p{L}++| ?\p{N}++|'(?:[sdmt]|ll|ve|re)| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s")
ASCII_SPLIT = re.compile(r" ?[A-Za-z]+| ?[0-9]+|'(?:[sdmt]|ll|ve|re)| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)


class TokenBytes(dict):
    """Token ids of a pretoken as little-endian 32-bit bytes; the first ``most`` stay cached."""

    def __init__(self, ranks_file: str, most: int = 600_000):
        super().__init__()
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.most, self.end = most, np.array([len(ranks)], "<u4").tobytes()
        self.encode = tiktoken.Encoding("ranks", pat_str=SPLIT.pattern, mergeable_ranks=ranks,
                                        special_tokens={}).encode_ordinary

    def __missing__(self, pretoken: str) -> bytes:
        ids = np.array(self.encode(pretoken), "<u4").tobytes()
        if len(self) < self.most and len(pretoken) <= 64:
            self[pretoken] = ids
        return ids

    def of(self, text: str) -> bytes:
        """Ids of a whole text: byte-level BPE never merges across pretokens or the end-of-text token."""
        split = ASCII_SPLIT if text.isascii() else SPLIT
        return self.end.join(b"".join(map(self.__getitem__, split.findall(part))) for part in text.split(END_OF_TEXT))


def cut_points(n: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of an n-token document; only the first may be short."""
    first = n % capacity or min(n, capacity)
    return [(0, first)] + [(at, capacity) for at in range(first, n, capacity)]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Tokenize whole texts, end each with id 0 and cut those longer than ``capacity``."""
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = TokenBytes(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = memoryview(cache.of(text.as_py() or "") + b"\0\0\0\0")
                rows += [(doc_id, i, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]))
                         for i, (start, length) in enumerate(cut_points(len(ids) // 4, capacity))]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.record_batch([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()),
                                   *(pa.array(c, pa.int64()) for c in columns[2:])], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECES)


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every length, each at most ``capacity``, taken in order."""
    open_ = [[] for _ in range(capacity + 1)]
    count = np.zeros(capacity + 1, np.int64)
    sequence, offset, made = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i, n in enumerate(lengths.tolist()):
        # change of the sum of squares when gap g becomes g - n; a full sequence no longer counts
        change = count[:capacity + 1 - n] - count[n:]
        change[0] = -count[n]
        room = np.flatnonzero(count[n:])
        if len(room):
            gap = n + int(room[np.argmin(change[room])])
            at = open_[gap].pop()
            count[gap] -= 1
        else:
            gap, at, made = capacity, made, made + 1
        sequence[i], offset[i] = at, capacity - gap
        if gap > n:
            open_[gap - n].append(at)
            count[gap - n] += 1
    return sequence, offset


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048) -> DataFrame:
    """Place every whole text of ``docs`` (doc_id, text) in sequences of ``capacity`` tokens.

    ``tokenizer`` is the rank file of a byte-level BPE vocabulary; the default is
    byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR names. Returns a row per piece: doc_id, piece, start, length,
    ids_crc32, sequence_id and offset. A null or empty text is its end token alone; repeated rows are
    packed each; an empty table gives no row. Documents are packed in groups of about
    ``DOCS_PER_GROUP`` by hash, so a group fits one task and leaves few gaps. Only
    piece lengths are shuffled, not texts.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    groups = max(1, round(docs.count() / DOCS_PER_GROUP))

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        sequence, offset = pack_lengths(table["length"].to_numpy(), capacity)
        return (table.drop_columns(["packing_group"])
                .append_column("sequence_id", pa.array(sequence + (key[0].as_py() << 40)))
                .append_column("offset", pa.array(offset)))

    pieces = token_pieces(docs, tokenizer, capacity)
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))
    return pieces.withColumn("packing_group", group).groupBy("packing_group").applyInArrow(pack, PACKED)
