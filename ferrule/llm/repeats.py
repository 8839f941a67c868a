"""Remove passages of WINDOW words or more that occur anywhere else in the corpus.

1. Every window has an anchor, the run of ANCHOR words in it with the smallest hash. Equal windows have equal
   anchors, so windows whose anchor occurs once cannot recur; about one word in thirteen starts an anchor.
2. If an anchor always stands in the same stretch of words, all windows around it recur. Where stretches
   differ, the windows themselves are counted.
3. The confirmed passages of a block of documents are compiled into an Aho-Corasick automaton, and
   the block's documents stream through it to find every occurrence. Automata are thus sharded by document,
   each document is read by one of them, and none is larger than the text of its block.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrule.llm.words import run_hashes, sliding_minimum, span_hashes, text_bytes, text_chunks, word_hashes, word_spans

WINDOW, ANCHOR = 35, 10
BLOCK_BYTES = 2 << 20
_PLACE = np.uint64((1 << 22) - 1)  # more than the words of a block


class Windows:
    """All windows of a block of texts, in order: start word, text, anchor and hashes."""

    def __init__(self, texts: pa.Array):
        raw, bounds = text_bytes(texts)
        self.raw, (self.word_start, self.word_end, self.first) = raw, word_spans(raw, bounds)
        self.words = word_hashes(raw, self.word_start, self.word_end)
        owner = np.repeat(np.arange(len(texts)), np.diff(self.first))
        anchors = run_hashes(self.words, ANCHOR)
        places = np.arange(len(anchors)).astype(np.uint64) & _PLACE  # tells equal neighbours apart
        least = sliding_minimum(anchors & ~_PLACE | places, WINDOW - ANCHOR + 1)
        self.start = np.flatnonzero(owner[:len(least)] == owner[WINDOW - 1:WINDOW - 1 + len(least)])
        self.text, self.least = owner[self.start], least[self.start]
        self.anchor = (self.least & ~_PLACE).view(np.int64)

    def stretches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, anchor and stretch hash of every anchor occurrence."""
        if not len(self.start):
            return self.text, self.anchor, self.anchor
        new = np.flatnonzero(np.append(True, (self.least[1:] != self.least[:-1]) | (self.text[1:] != self.text[:-1])))
        last = np.append(new[1:], len(self.start)) - 1
        hashes = span_hashes(self.words, self.start[new], self.start[last] + WINDOW)
        return self.text[new], self.anchor[new], (hashes + (last - new).astype(np.uint64)).view(np.int64)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.words, self.start, self.start + WINDOW).view(np.int64)

    def listed(self, keys: pa.Array, values: np.ndarray) -> np.ndarray:
        """Which windows have their value in the key list of their own text."""
        sizes = np.diff(np.append(0, np.cumsum(keys.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))))
        salt = np.arange(len(keys)) * 0x9E3779B97F4A7C1 + 1
        flat = keys.flatten().to_numpy(zero_copy_only=False) ^ np.repeat(salt, sizes.astype(np.int64))
        return np.isin(values ^ salt[self.text], flat)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches):
        text, anchor, stretch = Windows(batch["text"]).stretches()
        yield pa.record_batch([batch["row"].take(pa.array(text)), pa.array(anchor), pa.array(stretch)],
                              ["row", "key", "stretch"])


def _open_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches):
        windows = Windows(batch["text"])
        some = windows.listed(batch["keys"], windows.anchor)
        yield pa.record_batch([batch["row"].take(pa.array(windows.text[some])), pa.array(windows.hashes()[some])],
                              ["row", "key"])


def phrases(starts: np.ndarray, words: list[str]) -> list[str]:
    """Windows that tile every run of consecutive recurring windows of a text."""
    runs = np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1)
    tiles = [at for run in runs for at in [*range(run[0], run[-1], WINDOW), run[-1]]]
    return [f" {' '.join(words[at:at + WINDOW])} " for at in tiles]


def covered_words(automaton: ahocorasick.Automaton, words: list[str]) -> np.ndarray:
    """Which words of a text lie in an occurrence of a phrase of the automaton."""
    ends = np.cumsum([len(w) + 1 for w in words])  # where the blank after each word stands
    last = np.searchsorted(ends, [end for end, _ in automaton.iter(f" {' '.join(words)} ")])
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, last + 1 - WINDOW, 1)
    np.add.at(change, last + 1, -1)
    return np.cumsum(change[:-1]) > 0


def _kept_text(batch: pa.RecordBatch) -> tuple[list[int], list[int], list[str]]:
    """Number of words, number removed and kept words of each text."""
    windows = Windows(batch["text"])
    recurs = windows.listed(batch["keys"], windows.anchor) | windows.listed(batch["keys"], windows.hashes())
    data, counts, removed, kept, found = windows.raw.tobytes(), np.diff(windows.first), [], [], {}
    automaton, bounds = ahocorasick.Automaton(), np.searchsorted(windows.text, np.arange(len(counts) + 1))
    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        starts = windows.start[a:b][recurs[a:b]]
        if len(starts):
            spans = slice(windows.first[i], windows.first[i + 1])
            found[i] = [data[x:y].decode() for x, y in zip(windows.word_start[spans].tolist(), windows.word_end[spans].tolist())]
            for phrase in phrases(starts - windows.first[i], found[i]):
                automaton.add_word(phrase, True)
    automaton.make_automaton()
    for i in range(len(counts)):
        gone = covered_words(automaton, found[i]) if i in found else np.zeros(0, bool)
        removed.append(int(gone.sum()))
        kept.append(" ".join(w for w, out in zip(found[i], gone.tolist()) if not out) if i in found else None)
    return counts.tolist(), removed, kept


def _repeated(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and two more columns, __n_words and __n_removed.

    A word goes if a window of WINDOW consecutive words that covers it starts anywhere else with the
    same words, in the same text included; windows are judged on the input. A text that loses words becomes its
    kept words joined by single spaces; others stay as they are. Null texts stay null and count no word; repeated
    rows repeat each other.
    """
    keyed = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    slim = keyed.select(F.col("__row").alias("row"), F.col("text").cast("string").alias("text"))
    anchors = slim.mapInArrow(_anchors, "row long, key long, stretch long")
    known = anchors.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("stretch").alias("low"),
                                       F.max("stretch").alias("high")).where("n > 1")
    met = anchors.select("row", "key").join(known.select("key", (F.col("low") == F.col("high")).alias("settled")).hint("merge"), "key")
    open_ = met.where("not settled").groupBy("row").agg(F.collect_set("key").alias("keys"))
    windows = slim.join(open_.hint("merge"), "row").mapInArrow(_open_windows, "row long, key long")
    recurring = windows.join(_repeated(windows).hint("merge"), "key", "left_semi")
    keys = met.where("settled").select("row", "key").unionByName(recurring.select("row", "key"))
    keys = keys.groupBy(F.col("row").alias("__row")).agg(F.collect_set("key").alias("__keys"))
    found = keyed.join(keys.hint("merge"), "__row", "left")
    schema = docs.withColumns({"__n_words": F.lit(0).cast("long"), "__n_removed": F.lit(0).cast("long")}).schema
    columns, names = docs.columns, schema.names

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, limit=BLOCK_BYTES):
            counts, removed, kept = _kept_text(pa.record_batch([batch["text"], batch["__keys"]], ["text", "keys"]))
            changed = pa.array([n > 0 for n in removed], pa.bool_())
            text = pc.if_else(changed, pa.array(kept, pa.string()), batch["text"].cast(pa.string()))
            yield pa.record_batch([*(text if c == "text" else batch[c] for c in columns),
                                   pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], names)

    return found.select(*docs.columns, "__keys").mapInArrow(cut, schema)
