"""Near-duplicate documents by weighted DartMinHash signatures and banded joining.

A document is the multiset of its runs of ``WIDTH`` words. Each occurrence of a run has a unit of
weight at which hashed darts are thrown; a dart has a coordinate and a rank, and the earliest dart of every
coordinate makes the signature. Only darts up to a rank that fills all coordinates are generated.

Texts that agree in a band of coordinates meet in a bucket. There each is first compared with the bucket's most
central text, the one that meets the most others over all its bands, which joins a large group of copies
by a star of links. In buckets that then still hold several classes every pair of texts of different classes is
compared, by long sketches first. So two similar texts are missed only if they share no bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrule.llm.components import connected_components
from ferrule.llm.words import mixed, run_hashes, text_bytes, text_chunks, word_hashes, word_spans
from ferrule.session import fresh_path

WIDTH, BANDS, ROWS = 5, 25, 5
COORDINATES = BANDS * ROWS
_FIRST_SLAB = 1 / 64  # expected darts of a unit of weight in the lowest slab of ranks
_POISSON = 40
PART = 1000  # texts of a bucket that stay together; any two parts meet in one task
BINS = 1024
_SLACK = 0.1  # eight standard deviations of the similarity that a sketch of BINS estimates


def weighted_runs(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of WIDTH words and where each text's runs start.

    The n-th occurrence of a run in a text gets a hash of its own, which turns counts into weights.
    A text of fewer words is one run.
    """
    starts, ends, first = word_spans(raw, bounds)
    words = np.diff(first)
    hashes = word_hashes(raw, starts, ends)
    runs = np.append(run_hashes(hashes, WIDTH), np.zeros(min(len(hashes), WIDTH - 1), np.uint64))
    owner = np.repeat(np.arange(len(words)), words)
    keep = np.arange(len(hashes)) + WIDTH <= first[1:][owner]
    for i in np.flatnonzero((words > 0) & (words < WIDTH)):
        keep[first[i]] = True
        runs[first[i]] = run_hashes(hashes[first[i]:first[i + 1]], words[i])[0] + np.uint64(words[i])
    runs, owner = runs[keep], owner[keep]
    order = np.lexsort((runs, owner))
    runs, owner = runs[order], owner[order]
    if len(runs):
        firsts = np.flatnonzero(np.append(True, (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])))
        turn = np.arange(len(runs)) - np.repeat(firsts, np.diff(np.append(firsts, len(runs))))
        again = np.flatnonzero(turn)
        runs[again] = mixed(runs[again] + mixed(turn[again]))
    return runs, np.searchsorted(owner, np.arange(len(bounds)))


def _poisson_table(mean: float) -> np.ndarray:
    terms = np.cumprod(np.append(np.exp(-mean), mean / np.arange(1, _POISSON)))
    return np.cumsum(terms)


def dart_signatures(runs: np.ndarray, first: np.ndarray) -> np.ndarray:
    """COORDINATES dart hashes for each text; texts without runs get zeros."""
    sizes = np.diff(first)
    out = np.zeros((len(sizes), COORDINATES), np.uint64)
    # ranks count expected darts of a unit of weight; about e^-3 of all signatures then lack a coordinate
    reach = COORDINATES * (np.log(COORDINATES) + 3) / np.maximum(sizes, 1)
    todo = np.flatnonzero(sizes)
    while len(todo):
        owner = np.repeat(np.arange(len(todo)), sizes[todo])
        source = np.arange(len(owner)) + np.repeat(first[todo] - np.cumsum(sizes[todo]) + sizes[todo], sizes[todo])
        units, limit = runs[source], reach[todo][owner]
        texts, places, ranks, marks = [], [], [], []
        low, high, slab = 0.0, _FIRST_SLAB, 0
        while len(units):
            seed = mixed(units + np.uint64(slab * 0x632BE59BD9B4E019 % 2**64))
            darts = np.searchsorted(_poisson_table(high - low), (seed >> np.uint64(11)) * 2.0**-53)
            hit = np.repeat(np.arange(len(units)), darts)
            nth = np.arange(len(hit)) - np.repeat(np.cumsum(darts) - darts, darts)
            dart = mixed(seed[hit] + (nth + 1).astype(np.uint64))
            rank = low + (high - low) * (mixed(dart) >> np.uint64(11)) * 2.0**-53
            near = rank < limit[hit]
            texts.append(owner[hit][near])
            places.append((dart[near] % np.uint64(COORDINATES)).astype(np.int64))
            ranks.append(rank[near])
            marks.append(dart[near])
            more = limit > high
            units, owner, limit = units[more], owner[more], limit[more]
            low, high, slab = high, min(2 * high, high + 8), slab + 1
        text, place, rank, mark = map(np.concatenate, (texts, places, ranks, marks))
        order = np.argsort(-rank, kind="stable")  # the earliest dart is written last
        out[todo[text[order]], place[order]] = mark[order]
        todo = todo[(out[todo] == 0).any(axis=1)]
        reach[todo] *= 2
    return out


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One bucket key per text and band."""
    factors = mixed(np.arange(1, COORDINATES + 1)).reshape(BANDS, ROWS) | np.uint64(1)
    bands = (signatures.reshape(-1, BANDS, ROWS) * factors).sum(axis=2, dtype=np.uint64)
    return mixed(bands + np.arange(BANDS, dtype=np.uint64))


def similarities(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the word runs of two columns of texts."""
    keys = []
    for texts in (left, right):
        runs, first = weighted_runs(*text_bytes(texts))
        keys.append((mixed(np.repeat(np.arange(len(texts)), np.diff(first))) + runs, np.diff(first)))
    (a, n), (b, m) = keys
    shared = np.isin(a, b)
    both = np.bincount(np.repeat(np.arange(len(n)), n)[shared], minlength=len(n))
    return both / np.maximum(n + m - both, 1)


def _text_key(docs: DataFrame) -> DataFrame:
    text = F.col("text").cast("string")
    return docs.select("doc_id", F.xxhash64(text).alias("node"), text.alias("text"))


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches):
        signatures = dart_signatures(*weighted_runs(*text_bytes(batch["text"])))
        some = signatures.any(axis=1)
        offsets = np.append(0, np.cumsum(some * BANDS)).astype(np.int32)
        keys = pa.array(band_keys(signatures[some]).ravel().view(np.int64))
        yield pa.record_batch([batch["doc_id"], batch["node"], pa.ListArray.from_arrays(pa.array(offsets), keys)],
                              ["doc_id", "node", "bands"])


def _confirmed(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose whole texts are similar enough."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text_a"):
            near = pa.array(similarities(batch["text_a"], batch["text_b"]) >= similarity)
            yield pa.record_batch([batch["a"].filter(near), batch["b"].filter(near)], ["a", "b"])

    # compressed texts look small on disk, so neither side may be broadcast for its file size
    return (pairs.join(texts.toDF("a", "text_a").hint("merge"), "a").join(texts.toDF("b", "text_b").hint("merge"), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(confirm, "a long, b long"))


def bin_sketches(runs: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A byte of the least run hash in each of BINS bins for each text; zero where a bin is empty."""
    hashes = mixed(runs)
    least = np.full((len(first) - 1) * BINS, 2**64 - 1, np.uint64)
    cells = np.repeat(np.arange(len(first) - 1), np.diff(first)) * BINS + (hashes % np.uint64(BINS)).astype(np.int64)
    np.minimum.at(least, cells, hashes)
    marks = (least // np.uint64(BINS) % np.uint64(255) + np.uint64(1)).astype(np.uint8)
    return np.where(least == 2**64 - 1, np.uint8(0), marks).reshape(-1, BINS)


def class_links(runs: np.ndarray, first: np.ndarray, roots: np.ndarray, parts: np.ndarray,
                similarity: float) -> list[tuple[int, int]]:
    """Links that join the classes ``roots`` of texts; texts of two parts are compared across the parts only."""
    sketches, sizes, roots = bin_sketches(runs, first), np.diff(first), roots.copy()
    filled, whole, links = sketches > 0, parts.min() == parts.max(), []
    runs = np.unique(runs, return_inverse=True)[1]
    held = np.zeros(len(runs), bool)
    for i in range(len(sizes) - 1):
        others = i + 1 + np.flatnonzero((roots[i + 1:] != roots[i]) & (whole | (parts[i + 1:] != parts[i])))
        same = ((sketches[others] == sketches[i]) & filled[i]).sum(axis=1)
        others = others[same >= (similarity - _SLACK) * (filled[others] | filled[i]).sum(axis=1)]
        if not len(others):
            continue
        n = sizes[others]
        starts = np.cumsum(n) - n
        theirs = runs[np.arange(n.sum()) + np.repeat(first[others] - starts, n)]
        held[runs[first[i]:first[i + 1]]] = True
        both = np.add.reduceat(held[theirs].astype(np.int64), starts)
        held[runs[first[i]:first[i + 1]]] = False
        for j in others[both >= similarity * (n + sizes[i] - both)]:
            if roots[j] != roots[i]:
                links.append((i, int(j)))
                roots[roots == roots[j]] = roots[i]
    return links


def _links_between_classes(buckets: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between texts of different classes in ``buckets`` (key, node, root), no pair left out."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        runs, sizes = [], []
        for batch in text_chunks(table.to_batches()):
            found, first = weighted_runs(*text_bytes(batch["text"]))
            runs.append(found)
            sizes.append(np.diff(first))
        first = np.append(0, np.cumsum(np.concatenate(sizes)))
        node = table["node"].to_numpy()
        links = class_links(np.concatenate(runs), first, table["root"].to_numpy(), table["part"].to_numpy(), similarity)
        ends = node[np.array(links, np.int64).reshape(-1, 2)]
        return pa.table({"a": ends.max(axis=1), "b": ends.min(axis=1)})

    several = (buckets.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"),
                                          F.ceil(F.count(F.lit(1)) / PART).cast("int").alias("parts"))
               .where("low < high").select("key", "parts"))
    rows = (buckets.join(several, "key").withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select("key", F.least("part", "other").alias("left"), F.greatest("part", "other").alias("right"),
                    "part", "node", "root"))
    return (rows.join(texts.hint("merge"), "node").groupBy("key", "left", "right")
            .applyInArrow(compare, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Class of every row of ``docs`` (doc_id, text): doc_id, class_id, n_links.

    Two different texts are linked when the multisets of their five-word runs have a weighted
    Jaccard similarity of at least ``similarity``; classes are connected components, and class_id is the
    smallest doc_id in the class. n_links counts the confirmed links of a row's text. Equal texts share a
    class. Texts shorter than five words are one run; null and wordless texts and rows without doc_id stay
    alone (class_id is their own doc_id).
    """
    return _classified(docs, similarity).select("doc_id", "class_id", "n_links")


def _classified(docs: DataFrame, similarity: float) -> DataFrame:
    """``near_duplicates`` with two more columns: a hash of the text, and whether the row's class is kept in it."""
    keyed = _text_key(docs)
    signed = _stored(keyed.mapInArrow(_signed, "doc_id long, node long, bands array<long>"), "near-bands")

    # copies count once; a bucket's centre is the text that meets the most others
    rows = signed.groupBy("node").agg(F.first("bands").alias("bands")).select("node", F.explode("bands").alias("key"))
    crowded = rows.groupBy("key").agg(F.count(F.lit(1)).alias("met")).where("met > 1")
    rows = rows.join(crowded, "key")
    buckets = _stored(rows.join(rows.groupBy("node").agg(F.sum("met").alias("reach")), "node")
                      .select("node", "key", "reach"), "near-buckets")
    met = buckets.select("node").distinct()
    # what has met grows with the corpus, so it is never broadcast
    texts = _stored(keyed.join(met.hint("merge"), "node", "left_semi").groupBy("node").agg(F.first("text").alias("text")),
                    "near-texts")

    centres = buckets.groupBy("key").agg(F.max(F.struct("reach", "node")).alias("centre"))
    stars = _stored(buckets.join(centres, "key").where("node != centre.node")
                    .select("key", "node", F.col("centre.node").alias("centre")), "near-stars")
    pairs = stars.select(F.greatest("node", "centre").alias("a"), F.least("node", "centre").alias("b")).distinct()
    links = _stored(_confirmed(pairs, texts, similarity), "near-links")
    roots = connected_components(links)
    # the centres have met all others of their buckets
    rest = stars.join(roots, "node", "left").select("key", "node", F.coalesce("root", "node").alias("root"))
    more = _stored(_links_between_classes(rest, texts, similarity), "near-links")
    if not more.isEmpty():
        links = links.union(more)
        roots = connected_components(links)

    degree = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(
        F.count(F.lit(1)).alias("n_links"))
    texts = signed.where("size(bands) > 0 and doc_id is not null").groupBy("node").agg(F.min("doc_id").alias("first"))
    texts = texts.join(roots, "node", "left").join(degree, "node", "left").withColumn(
        "root", F.coalesce("root", "node"))
    classes = texts.groupBy("root").agg(F.min(F.struct("first", "node")).alias("kept"))
    member = texts.join(classes, "root").select("node", F.col("kept.first").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                                                (F.col("node") == F.col("kept.node")).alias("keeps"))
    found = signed.withColumn("own", F.when(F.size("bands") > 0, F.col("node"))).join(
        member.withColumnRenamed("node", "own"), "own", "left")
    return found.select("doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id")).alias("class_id"),
                        F.coalesce("n_links", F.lit(0)).alias("n_links"), "node", F.coalesce("keeps", F.lit(True)).alias("keeps"))


def without_near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs``, all columns, less those whose text repeats or nearly repeats one that stays.

    Of each class the text with the smallest doc_id stays. Different texts that share a doc_id are judged apart; of rows
    that repeat both id and text one stays. Rows without doc_id all stay.
    """
    kept = _classified(docs, similarity).where("doc_id = class_id AND keeps").select(
        F.col("doc_id").alias("__kept"), F.col("node").alias("__node")).distinct()
    keyed = docs.withColumn("__text", F.xxhash64(F.col("text").cast("string")))
    known = keyed.where("doc_id is not null").dropDuplicates(["doc_id", "__text"])
    same = (known["doc_id"] == kept["__kept"]) & (known["__text"] == kept["__node"])
    return known.join(kept, same, "left_semi").unionByName(keyed.where("doc_id is null")).drop("__text")
