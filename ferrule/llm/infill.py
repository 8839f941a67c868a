"""Reorder texts for fill-in-the-middle training, and restore them exactly.

A text is cut into prefix, middle and suffix between units: a unit is a word with the white space before it, or the white
space that ends the text. The cuts are scanned on the text's bytes, a sentinel is inserted into a bytearray before each part, and
the parts trade places by rotations of three reversals each. Restoring finds the sentinels and rotates back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrule.llm.words import text_bytes, text_chunks, word_spans

PREFIX, MIDDLE, SUFFIX = b"<P>", b"<M>", b"<S>"
PLAN = "__infill"
_PLAN_TYPE = pa.struct([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())])


def rotate(buffer: bytearray, start: int, middle: int, end: int) -> None:
    """Exchange ``buffer[start:middle]`` with ``buffer[middle:end]`` in place."""
    for a, b in ((start, middle), (middle, end), (start, end)):
        buffer[a:b] = buffer[a:b][::-1]


def reorder(text: bytes, first: int, second: int, form: str) -> bytes:
    """Mark the parts that end at bytes ``first`` and ``second``, and put them in the order of ``form``."""
    buffer = bytearray(text)
    for at, sentinel in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        buffer[at:at] = sentinel
    suffix = second + len(PREFIX) + len(MIDDLE)
    rotate(buffer, first + len(PREFIX) if form == "psm" else 0, suffix, len(buffer))
    return bytes(buffer)


def restore(output: bytes, form: str) -> bytes:
    """The text that ``reorder`` was given."""
    if form == "plain":
        return output
    buffer = bytearray(output)
    if form == "psm":
        rotate(buffer, buffer.index(SUFFIX), buffer.index(MIDDLE), len(buffer))
    else:
        rotate(buffer, 0, buffer.index(PREFIX), len(buffer))
    for sentinel in (SUFFIX, MIDDLE, PREFIX):
        at = buffer.index(sentinel)
        del buffer[at:at + len(sentinel)]
    return bytes(buffer)


def _characters(text: bytes) -> int:
    return len(text) - int(np.count_nonzero(np.frombuffer(text, np.uint8) & 0xC0 == 0x80))


def _reordered(texts: pa.Array, draws: list[list[int]], share: int, suffix_first: int) -> tuple[pa.Array, pa.Array]:
    raw, bounds = text_bytes(texts)
    _, word_end, first_word = word_spans(raw, bounds)
    outputs, plans = [], []
    for i, (low, high, forms, orders) in enumerate(draws):
        text = raw[bounds[i]:bounds[i + 1]].tobytes()
        ends = word_end[first_word[i]:first_word[i + 1]] - bounds[i]
        n = len(ends) + int(len(text) > (ends[-1] if len(ends) else 0))
        if not text or forms % 100 >= share or any(s in text for s in (PREFIX, SUFFIX, MIDDLE)):
            outputs.append(text)
            plans.append((n, "plain", None, None))
            continue
        first, second = (0 if k == 0 else int(ends[k - 1]) if k <= len(ends) else len(text)
                         for k in sorted((low % (n + 1), high % (n + 1))))
        form = "spm" if orders % 100 < suffix_first else "psm"
        outputs.append(reorder(text, first, second, form))
        plans.append((n, form, _characters(text[:first]), _characters(text[first:second])))
    columns = [pa.array(c, t.type) for c, t in zip(zip(*plans), _PLAN_TYPE)]
    return pa.array(outputs, pa.binary()).cast(pa.string()), pa.StructArray.from_arrays(columns, fields=list(_PLAN_TYPE))


def with_infilling(docs: DataFrame, seed: int = 42, share: int = 50, suffix_first: int = 80) -> DataFrame:
    """Reorder ``text`` for infilling in ``share`` percent of ``docs``, ``suffix_first`` percent of them suffix first.

    Adds the struct ``__infill`` (replacing a column of that name): units n, form (plain, psm or spm), and the code points
    of prefix and middle, null if plain. Empty texts and those that hold a sentinel stay plain; a null text becomes an empty
    one. Cuts and form are drawn from ``seed`` and doc_id alone, so rows that repeat a doc_id share their draws, as do all
    rows without one; an empty table stays empty.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = F.array(*(F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)))
    docs = docs.withColumn(PLAN, draws).withColumn("text", F.col("text").cast("string"))
    names = docs.columns
    schema = docs.withColumn(PLAN, F.lit(None).cast("struct<n:long,form:string,prefix_chars:long,middle_chars:long>")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            text, plan = _reordered(batch["text"], batch[PLAN].to_pylist(), share, suffix_first)
            yield pa.record_batch([{"text": text, PLAN: plan}.get(c, batch[c]) for c in names], names)

    return docs.mapInArrow(run, schema)


def without_infilling(docs: DataFrame) -> DataFrame:
    """Put the texts of ``with_infilling`` back in their first order; columns stay as they are."""
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            forms = batch[PLAN].field("form").to_pylist()
            texts = batch["text"].cast(pa.binary()).to_pylist()
            back = pa.array([restore(t, f) for t, f in zip(texts, forms)], pa.binary()).cast(pa.string())
            yield pa.record_batch([back if c == "text" else batch[c] for c in names], names)

    return docs.mapInArrow(run, docs.schema)
