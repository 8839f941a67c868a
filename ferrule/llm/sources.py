"""Audit how differently the sources of a language use its terms.

A term is a run of ASCII letters and characters beyond ASCII, with A to Z lower-cased. Each task points at the start of
every term in its Arrow buffers and sorts the pointers by a multikey quicksort that compares eight bytes at a time; runs of
equal terms give occurrences and documents per source. Spark sums these counts, and a language's terms are then
dealt over tasks, each of which compares all its sources on its share of the terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferrule.llm.words import text_bytes, text_chunks
from ferrule.session import cut_lineage

MIN_DOCUMENTS, TOP = 3, 200
CELLS_PER_TASK = 4_000_000  # terms times sources
CHUNK_BYTES, STEPS = 8 << 20, 8

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def term_pointers(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and text index of every term."""
    letter = _LETTER[raw]
    begins, ends = letter.copy(), letter.copy()
    begins[1:] &= ~letter[:-1]
    ends[:-1] &= ~letter[1:]
    inner = bounds[(bounds > 0) & (bounds < len(raw))]  # terms never cross texts
    begins[inner] = letter[inner]
    ends[inner - 1] = letter[inner - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1 - starts, np.searchsorted(bounds, starts, "right") - 1


def sorted_runs(raw: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order the pointers by their terms, and say where a run of equal terms begins.

    Every turn sorts the slices of pointers that are still equal by their next eight bytes. Terms that end are padded
    with zero bytes, which no term holds. What is still equal after ``STEPS`` turns is compared as a whole.
    """
    padded = np.append(raw, np.zeros(8, np.uint8))
    order, new = np.arange(len(starts)), np.zeros(len(starts), bool)
    new[:1] = True
    slots = np.arange(len(starts))  # places of the order whose slice is not settled
    for depth in range(0, 8 * STEPS, 8):
        pointers, slices = order[slots], np.cumsum(new[slots])
        left, key = lengths[pointers] - depth, np.zeros(len(slots), np.uint64)
        for i in range(8):
            byte = padded[np.minimum(starts[pointers] + depth + i, len(raw))]
            key = key << np.uint64(8) | np.where(i < left, byte, 0).astype(np.uint64)
        by = np.lexsort((key, slices)) if depth else np.argsort(key)
        order[slots], key = pointers[by], key[by]
        new[slots[1:]] |= key[1:] != key[:-1]
        first = new[slots]
        slots = slots[(left[by] >= 8) & ~(first & np.append(first[1:], True))]
        if not len(slots):
            return order, new
    data, slices = raw.tobytes(), np.cumsum(new[slots]).tolist()
    rest = sorted((part, data[starts[p] + 8 * STEPS:starts[p] + lengths[p]], p) for part, p in zip(slices, order[slots].tolist()))
    order[slots] = [p for _, _, p in rest]
    new[slots[1:]] |= [a[:2] != b[:2] for a, b in zip(rest, rest[1:])]
    return order, new


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term per lang and source of a chunk of documents."""
    for batch in text_chunks(batches, limit=CHUNK_BYTES):
        raw, bounds = text_bytes(batch["text"])
        raw = _LOWER[raw]
        starts, lengths, text = term_pointers(raw, bounds)
        if not len(starts):
            continue
        order, new = sorted_runs(raw, starts, lengths)
        lang, source = (pc.dictionary_encode(batch[c]).indices.to_numpy(zero_copy_only=False) for c in ("lang", "source"))
        part = lang.astype(np.int64) << 32 | source
        run, text = np.cumsum(new), text[order]
        by = np.lexsort((text, part[text], run))
        run, text, order = run[by], text[by], order[by]
        first = np.append(True, (run[1:] != run[:-1]) | (part[text[1:]] != part[text[:-1]]))
        document = first | np.append(True, text[1:] != text[:-1])
        at, data = np.flatnonzero(first), raw.tobytes()
        terms = [data[a:a + n] for a, n in zip(starts[order[at]].tolist(), lengths[order[at]].tolist())]
        rows = batch.select(["lang", "source"]).take(pa.array(text[at]))
        yield pa.record_batch([*rows.columns, pa.array(terms, pa.binary()).cast(pa.string()),
                               pa.array(np.diff(np.append(at, len(run)))), pa.array(np.add.reduceat(document.astype(np.int64), at))],
                              ["lang", "source", "term", "n", "documents"])


def share(count: str, total: str, terms: str) -> Column:
    """Smoothed share of ``count`` in ``total``, in billionths; exact for any long."""
    return F.expr(f"1 + (1000000000BD * ({count} + 1)) div ({total} + {terms})")


def _pair_sums(rows: pa.Table) -> pa.Table:
    """Sum the divergence of every ordered pair of a language's sources over one part of its terms."""
    is_source = pc.is_null(rows["term"])
    sources, uses = rows.filter(is_source), rows.filter(pc.invert(is_source))
    names = sources["source"].combine_chunks()
    term = pc.dictionary_encode(uses["term"].combine_chunks())
    shares = np.repeat(sources["share"].to_numpy()[:, None], len(term.dictionary), axis=1)
    shares[pc.index_in(uses["source"], names).to_numpy(), term.indices.to_numpy(zero_copy_only=False)] = uses["share"].to_numpy()
    sums = [((own - shares) ** 2 // shares).sum(axis=1) for own in shares]
    one, other = (~np.eye(len(names), dtype=bool)).nonzero()
    return pa.table({"lang": pa.repeat(rows["lang"][0], len(one)), "source": names.take(pa.array(one)),
                     "item": names.take(pa.array(other)), "value": np.array(sums, np.int64).reshape(len(names), -1)[one, other]})


def source_divergence(docs: DataFrame) -> DataFrame:
    """How far the term shares of each source of a language lie from those of its other sources and of the language.

    A language keeps the V terms that stand in at least MIN_DOCUMENTS of its documents. A source uses a term with share
    p = 1 + floor(10^9 (count + 1) / (all + V)); f = floor((p - q)^2 / q) compares it with another share q. Returns lang,
    source, part, item, value and rank (by falling value, then item). Part ``pair`` lists each other source of the
    language and the sum of f over all kept terms; part ``term`` lists the TOP terms that the source uses more than
    its language does. Null texts, langs and sources count as empty ones; repeated rows are documents of their own. Sources without
    terms take part with count 0, a language without kept terms gives pairs of value 0, and an empty table gives no rows.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    schema = "lang string, source string, term string, n long, documents long"
    # Dealt by language and term, the counts are summed per source and per language in the same tasks.
    counts = docs.mapInArrow(_term_counts, schema).repartition("lang", "term").groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    same = Window.partitionBy("lang", "term")
    uses = cut_lineage(counts.withColumns({"lang_n": F.sum("n").over(same), "documents": F.sum("documents").over(same)}).where(
        F.col("documents") >= MIN_DOCUMENTS).drop("documents"))
    kept = uses.groupBy("lang", "term").agg(F.max("lang_n").alias("lang_n"))
    languages = kept.groupBy("lang").agg(F.count("term").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
    parts = F.ceil(F.col("terms") * F.count("source").over(Window.partitionBy("lang")) / CELLS_PER_TASK)
    sources = cut_lineage(sources.withColumn("parts", F.greatest(parts, F.lit(1))).fillna(0))
    uses = uses.join(sources, ["lang", "source"]).withColumns(
        {"share": share("n", "total", "terms"), "part": F.pmod(F.xxhash64("term"), "parts")})

    absent = sources.select("lang", "source", F.lit(None).cast("string").alias("term"),
                            F.when(F.col("terms") > 0, share("0L", "total", "terms")).otherwise(1).alias("share"),
                            F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    pairs = uses.select(absent.columns).union(absent).groupBy("lang", "part").applyInArrow(
        _pair_sums, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    common = share("lang_n", "lang_total", "terms")
    over = uses.withColumn("common", common).where("share > common").select(
        "lang", "source", F.col("term").alias("item"), F.expr("(share - common) * (share - common) div common").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
              for part, rows in (("pair", pairs), ("term", over))]
    return ranked[0].union(ranked[1].where(F.col("rank") <= TOP))
