"""Document fingerprints from closed syncmers.

Of all k-byte windows of a text, those are kept whose smallest inner s-byte window (by hash)
lies at the first or last place. Whether a window is kept depends on its own bytes alone, so
shared passages keep the same anchors wherever they stand. The fingerprint is the sketch of the
``SKETCH`` smallest anchor hashes; likeness estimates the Jaccard similarity of two anchor multisets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ferrule.llm.words import mixed, text_bytes, text_chunks

K, S, SKETCH = 12, 4, 64


def closed_syncmers(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index, start in the text (negative in the margin) and hash of every closed syncmer.

    Texts get a margin of K - 1 zero bytes, so that texts shorter than K have anchors too.
    """
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    padded = np.zeros(len(raw) + (K - 1) * len(bounds) + S, np.uint32)
    padded[np.arange(len(raw)) + (text + 1) * (K - 1)] = raw
    inner = padded[:-3] | padded[1:-2] << 8 | padded[2:-1] << 16 | padded[3:] << 24
    order = inner * np.uint32(0x9E3779B1)
    order ^= order >> np.uint32(15)
    order *= np.uint32(0x85EBCA77)
    least, width = order, 1
    while width < K - S + 1:
        step = min(width, K - S + 1 - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    at = np.flatnonzero((order[:len(least)] == least) | (order[K - S:K - S + len(least)] == least))
    starts = bounds[:-1] + np.arange(1, len(bounds)) * (K - 1)
    owner = np.searchsorted(starts - (K - 1), at, "right") - 1
    sizes = np.diff(bounds)
    inside = (at < (starts + sizes)[owner]) & (sizes[owner] > 0)  # the margin of an empty text is no content
    at, owner = at[inside], owner[inside]
    low = inner[at].astype(np.uint64) | inner[at + 4].astype(np.uint64) << np.uint64(32)
    return owner, at - starts[owner], mixed(mixed(low) ^ inner[at + 8])


def sketches(texts: pa.Array) -> list[str]:
    """The fingerprint of every text: its smallest anchor hashes, 8 hex digits each, ascending."""
    raw, bounds = text_bytes(texts)
    owner, _, hashes = closed_syncmers(raw, bounds)
    keys = np.sort(owner.astype(np.uint64) << np.uint64(32) | hashes >> np.uint64(32))
    if len(keys):  # a repeated anchor counts as often as it stands in the text
        firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        turn = np.arange(len(keys)) - np.repeat(firsts, np.diff(np.append(firsts, len(keys))))
        again = np.flatnonzero(turn)
        keys[again] = keys[again] >> np.uint64(32) << np.uint64(32) | mixed(
            keys[again] ^ mixed(turn[again])) >> np.uint64(32)
        keys.sort()
    ends = np.searchsorted(keys, np.arange(len(bounds), dtype=np.uint64) << np.uint64(32))
    digits = keys.astype(np.uint32).astype(">u4").tobytes()
    return [digits[4 * a:4 * min(b, a + SKETCH)].hex() for a, b in zip(ends[:-1], ends[1:])]


def with_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Fingerprint whole texts: ``columns`` maps a text column to the name of its fingerprint.

    The text columns are replaced by their fingerprints, other columns stay. Equal texts have equal
    fingerprints; a null or empty text has the empty one.
    """
    kept = [c for c in docs.columns if c not in columns]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in kept]
                       + [f"`{name}` string" for name in columns.values()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, next(iter(columns))):
            yield pa.record_batch([*(batch[c] for c in kept),
                                   *(pa.array(sketches(batch[c]), pa.string()) for c in columns)],
                                  [*kept, *columns.values()])

    return docs.mapInArrow(run, schema)


def likeness(a: str | Column, b: str | Column) -> Column:
    """Estimated share of anchors that two fingerprints have in common, 0 to 1; two empty ones are alike."""
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(left.to_pylist(), right.to_pylist()):
            x = {x[i:i + 8] for i in range(0, len(x or ""), 8)}
            y = {y[i:i + 8] for i in range(0, len(y or ""), 8)}
            union = sorted(x | y)[:SKETCH]
            out.append(sum(h in x and h in y for h in union) / len(union) if union else 1.0)
        return pa.array(out, pa.float64())

    return arrow_udf(compare, "double")(F.col(a) if isinstance(a, str) else a, F.col(b) if isinstance(b, str) else b)
