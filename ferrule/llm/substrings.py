"""Remove every byte that lies in a string of LENGTH bytes which occurs anywhere else in the corpus.

The suffixes of all texts are ranked by distributed prefix doubling, on a sparse set of positions. A position is sampled if
the hash of the ANCHOR bytes there is the smallest of some RUN consecutive positions. Equal strings thus have equal
samples, and every string of LENGTH bytes belongs to the first sample that its own bytes decide.

1. The first rank of a sample is a hash of the text up to the next sample. Spark sorts the ranks, drops unique ones, pairs
   each rank with that of the sample 1, 2, 4, ... places further on and ranks the pairs, until a sample is
   unique or its strings need not hold the next pair.
2. The strings of the samples left are compared in blocks of neighbours, and blocks are cut smaller where needed. If nothing else
   holds the part that a block's strings share, none recurs. If that part always has the same surroundings, all do.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferrule.llm.words import mixed, text_bytes, text_chunks
from ferrule.session import cut_lineage

LENGTH, RUN, ANCHOR = 400, 128, 24
REACH = LENGTH - 2 * RUN - ANCHOR + 2  # how far ahead of a sample all its strings decide the samples
BLOCKS = (RUN, 8, 1)  # strings compared at once
CHUNK_BYTES = 1 << 20

_CODES = np.random.default_rng(20240811).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15


@functools.lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class Strings:
    """Hashes of any strings of a block of texts, each from two running sums."""

    def __init__(self, raw: np.ndarray):
        size = 1 << len(raw).bit_length()
        self.inverse = _powers(pow(_STEP, -1, 2**64), size)
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.multiply(_CODES[raw], _powers(_STEP, size)[:len(raw)], out=self.sums[1:])
        np.cumsum(self.sums, out=self.sums)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def pack(low: np.ndarray, high: np.ndarray, place: np.ndarray) -> np.ndarray:
    """One number for the strings that start at ``low`` to ``high`` and belong to the sample at ``place``."""
    return low << 16 | (place - low) << 8 | (high - low)


def _samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number, first rank and strings of every sample, and the number of samples within reach."""
    for batch in text_chunks(batches, limit=CHUNK_BYTES):
        raw, bounds = text_bytes(batch["text"])
        if len(raw) < LENGTH:
            continue
        strings, places = Strings(raw), np.arange(len(raw) - ANCHOR + 1)
        least = strings.hashes(places, places + ANCHOR) >> np.uint64(32) << np.uint64(32) | places.astype(np.uint64)
        width = 1
        while width < RUN:  # smallest hash of RUN neighbours, the first of equal ones
            least = np.minimum(least[:-min(width, RUN - width)], least[min(width, RUN - width):])
            width *= 2
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        runs = np.flatnonzero(text[:len(least)] == text[len(raw) - len(least):])
        chosen = (least[runs] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        new = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1])[:len(runs)])
        place, text, low = chosen[new], text[runs[new]], runs[new]
        high = np.minimum(np.append(runs[new[1:] - 1], runs[-1:]), bounds[1:][text] - LENGTH)
        number = np.arange(len(new))
        ahead = np.minimum(np.searchsorted(place, place + REACH, "right"), np.searchsorted(text, text, "right")) - 1 - number
        rank = strings.hashes(place, place[number + (ahead > 0)] + ANCHOR)
        first = bounds[:-1][text]
        packed = np.where(high >= low, pack(low - first, high - first, place - first), -1)
        yield pa.record_batch([batch["__row"].take(pa.array(text)), pa.array((number - np.searchsorted(text, text)).astype(np.int32)),
                               pa.array(ahead.astype(np.int32)), pa.array(packed), pa.array(rank.view(np.int64))],
                              ["__row", "number", "ahead", "strings", "rank"])


def repeated_samples(texts: DataFrame) -> DataFrame:
    """Rows and strings of the samples whose suffixes recur as far as their strings must hold them."""
    same = Window.partitionBy("rank")
    ranked = texts.mapInArrow(_samples, "__row long, number int, ahead int, strings long, rank long")
    done, offset = [], 1
    while True:
        ranked = cut_lineage(ranked.withColumn("n", F.count(F.lit(1)).over(same)).where("n > 1").drop("n"))
        done.append(ranked.where((F.col("ahead") < 2 * offset) & (F.col("strings") >= 0)).select("__row", "strings"))
        if ranked.where(F.col("ahead") >= 2 * offset).isEmpty():
            return functools.reduce(DataFrame.union, done)
        further = Window.partitionBy("__row").orderBy("number").rangeBetween(offset, offset)
        ranked = ranked.withColumn("next", F.first("rank").over(further)).where(
            (F.col("ahead") >= 2 * offset) & F.col("next").isNotNull()).withColumn("rank", F.xxhash64("rank", "next")).drop("next")
        offset *= 2


def _blocks(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut listed strings into blocks of ``width`` starts, counted from their sample, and hash what a block shares and spans."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, limit=CHUNK_BYTES):
            raw, bounds = text_bytes(batch["text"])
            lists = batch["__listed"]
            packed = lists.flatten().to_numpy(zero_copy_only=False)
            text = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
            low = packed >> 16
            place, high = low + (packed >> 8 & 255), low + (packed & 255)
            nearest, furthest = (place - high) // width, (place - low) // width
            count = furthest - nearest + 1
            owner = np.repeat(np.arange(len(packed)), count)
            block = nearest[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
            last = place[owner] - block * width  # last start that the block may hold
            start, end, text = np.maximum(low[owner], last - width + 1), np.minimum(high[owner], last), text[owner]
            strings, first = Strings(raw), bounds[:-1][text]
            key = strings.hashes(first + last, first + last - width + 1 + LENGTH) + block.astype(np.uint64)
            around = strings.hashes(first + start, first + end + LENGTH) + (last - start).astype(np.uint64)
            yield pa.record_batch([batch["__row"].take(pa.array(text)), pa.array(pack(start, end, place[owner])),
                                   pa.array(key.view(np.int64)), pa.array(around.view(np.int64))],
                                  ["__row", "strings", "key", "around"])
    return run


def _lists(strings: DataFrame) -> DataFrame:
    return strings.groupBy("__row").agg(F.collect_set("strings").alias("__listed")).hint("merge")


def _cut(text: bytes, packed: np.ndarray) -> tuple[int, int, int, bytes]:
    """Bytes of a text, bytes and runs removed, and the bytes left, given the strings that recur."""
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, packed >> 16, 1)
    np.add.at(change, (packed >> 16) + (packed & 255) + LENGTH, -1)
    gone = np.cumsum(change[:-1]) > 0
    runs = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
    return len(text), int(gone.sum()), runs, np.frombuffer(text, np.uint8)[~gone].tobytes()


CUT = "__cut"


def without_repeated_bytes(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct ``__cut`` (replacing a column of that name): n_bytes, n_removed, n_spans and the bytes kept.

    A byte of the UTF-8 text goes if a string of LENGTH bytes that covers it starts anywhere else, in the same text
    included; strings are judged on the input and never cross texts. What is kept is binary, since a cut may fall
    inside a character. Null texts count as empty; repeated rows repeat each other; an empty table stays empty.
    """
    docs = docs.drop(CUT)
    texts = docs.withColumn("__row", F.xxhash64("doc_id", "text")).withColumn("text", F.col("text").cast("string"))
    listed, settled = repeated_samples(texts.select("__row", "text")), []
    texts, same = texts.repartition("__row"), Window.partitionBy("key")
    for width in BLOCKS:
        blocks = texts.join(_lists(listed), "__row").mapInArrow(_blocks(width), "__row long, strings long, key long, around long")
        found = blocks.select("__row", "strings", F.count("key").over(same).alias("n"), F.min("around").over(same).alias("least"),
                              F.max("around").over(same).alias("most")).where("n > 1")
        settled.append(found.where("least = most").select("__row", "strings"))
        listed = found.where("least < most").select("__row", "strings")
    columns = docs.columns
    schema = docs.withColumn("text", F.col("text").cast("string")).withColumn(CUT, F.lit(None).cast("struct<n_bytes:long,n_removed:long,n_spans:long,kept:binary>")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            cuts = [_cut((text or "").encode(), np.array(packed or [], np.int64))
                    for text, packed in zip(batch["text"].to_pylist(), batch["__listed"].to_pylist())]
            fields = [pa.array(values, kind) for values, kind in zip(zip(*cuts), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            cut = pa.StructArray.from_arrays(fields, ["n_bytes", "n_removed", "n_spans", "kept"])
            yield pa.record_batch([*(batch[c] for c in columns), cut], [*columns, CUT])

    found = texts.join(_lists(functools.reduce(DataFrame.union, settled)), "__row", "left")
    return found.mapInArrow(run, schema)
