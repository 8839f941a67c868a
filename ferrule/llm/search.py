"""Exact top-k BM25 search with block-max pruning, run per shard and merged.

Each shard of documents has an inverted index. A query first adds up the impacts of its rarer terms, whose lists are short. What its
common terms can add is bounded by their largest impacts in each block of documents, so only documents whose bound reaches the k-th best
score so far are scored in full. Document counts and lengths are global, so scores of different shards compare and their merged top k
is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferrule.llm.words import text_bytes, text_chunks, word_hashes, word_spans
from ferrule.session import cut_lineage

K1, B, BLOCK, SHARD_BYTES, CHUNK_BYTES = 1.2, 0.75, 64, 32 << 20, 1 << 20
COMMON = 8  # a term is common if more than one document in so many has it
GUESSES = 3  # so many times k leading documents are scored first
SLACK = 1e-5  # for sums in single precision


def term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, term and count of every distinct term of each text, and the texts' lengths in terms."""
    plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts.cast(pa.string()), "")), r"[^\p{L}\p{N}]+", " ")
    raw, bounds = text_bytes(plain)
    starts, ends, first = word_spans(raw, bounds)
    owner, terms = np.repeat(np.arange(len(texts)), np.diff(first)), word_hashes(raw, starts, ends).view(np.int64)
    order = np.lexsort((terms, owner))
    owner, terms = owner[order], terms[order]
    new = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (terms[1:] != terms[:-1]))) if len(terms) else owner
    return owner[new], terms[new], np.diff(np.append(new, len(terms))), np.diff(first)


class ShardIndex:
    """Inverted index of one shard of documents, built from their ``term_counts``; ``average`` is the mean length everywhere.

    Documents are numbered by length, so that those of a block have similar impacts. A common term has a row with its impact in every
    document and one with its largest impact in each block; any other has a list of postings.
    """

    def __init__(self, counted: list[tuple[np.ndarray, ...]], average: float):
        begun = np.cumsum([0, *(len(part[3]) for part in counted)])
        owner = np.concatenate([part[0].astype(np.int32) + np.int32(b) for part, b in zip(counted, begun)])
        terms, count, lengths = (np.concatenate([part[i] for part in counted]) for i in (1, 2, 3))
        self.rows, self.size = np.argsort(lengths, kind="stable"), len(lengths)
        self.impact = count * (K1 + 1) / (count + (K1 * (1 - B + B * lengths / max(average, 1e-9)))[owner])
        self.first, self.count = np.searchsorted(owner, self.rows), np.bincount(owner, minlength=self.size)[self.rows]
        number = np.empty(self.size, np.int32)
        number[self.rows] = np.arange(self.size)
        order = np.argsort(terms, kind="stable")
        terms = terms[order]
        new = np.diff(terms, prepend=terms[:1] - 1) != 0
        self.terms, self.term = terms[new], np.empty(len(terms), np.int32)
        self.term[order] = np.cumsum(new) - 1
        sizes = np.bincount(self.term, minlength=len(self.terms))
        common = sizes * COMMON > self.size
        self.row = np.where(common, np.cumsum(common) - 1, -1).astype(np.int32)
        often = np.repeat(common, sizes)
        blocks = -(-self.size // BLOCK)
        self.common = np.zeros((np.count_nonzero(common), blocks * BLOCK), np.float32)
        self.common[self.row[self.term[order[often]]], number[owner[order[often]]]] = self.impact[order[often]]
        self.most = self.common.reshape(-1, blocks, BLOCK).max(axis=2)
        order = order[~often]
        self.doc, self.part = number[owner[order]], self.impact[order].astype(np.float32)
        self.start = np.append(0, np.cumsum(np.where(common, 0, sizes)))
        self.weight = np.zeros(len(self.terms))

    def top(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of documents that share a term with the query, its ``k`` best and all that tie with them included."""
        at = np.searchsorted(self.terms, terms)
        at[at == len(self.terms)] = 0
        known = self.terms[at] == terms if len(self.terms) else np.zeros(len(terms), bool)
        at, weights = at[known], weights[known]
        row = self.row[at]
        rare, row, ahead = at[row < 0], row[row >= 0], weights[row >= 0].astype(np.float32)
        some = [slice(a, b) for a, b in zip(self.start[rare].tolist(), self.start[rare + 1].tolist())]
        scores = np.zeros(self.common.shape[1])
        if some:
            each = np.repeat(weights[self.row[at] < 0], self.start[rare + 1] - self.start[rare])
            each *= np.concatenate([self.part[s] for s in some])
            scores = np.bincount(np.concatenate([self.doc[s] for s in some]), each, minlength=len(scores))

        def kth_best(docs: np.ndarray) -> tuple[np.ndarray, float]:
            whole = scores[docs] + ahead @ self.common[row[:, None], docs]
            return whole, np.partition(whole, -k)[-k] * (1 - SLACK) if len(docs) > k else 0.0

        # The documents that lead without the common terms bound the k-th best score from below.
        leading = np.argpartition(scores[:self.size], -GUESSES * k)[-GUESSES * k:] if self.size > GUESSES * k else np.zeros(0, int)
        least = kth_best(leading)[1]
        bounds = scores.reshape(-1, BLOCK) + (ahead @ self.most[row])[:, None]
        left = np.flatnonzero(bounds.ravel()[:self.size] * (1 + SLACK) >= least)
        whole, better = kth_best(left)
        left = left[(whole >= max(least, better)) & (whole > 0)]
        return self.exact(left, at, weights)

    def exact(self, docs: np.ndarray, at: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of some documents; equal texts get the same score in every shard."""
        self.weight[at] = weights
        n = self.count[docs]
        place = np.arange(n.sum()) + np.repeat(self.first[docs] - np.cumsum(n) + n, n)
        scores = np.bincount(np.repeat(np.arange(len(docs)), n), self.weight[self.term[place]] * self.impact[place], minlength=len(docs))
        self.weight[at] = 0
        return self.rows[docs], scores


def top_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents of ``docs`` (doc_id, text) with the best BM25 score for each query (query_id, text).

    Returns query_id, rank (from 1), doc_id, score. All terms of a query text count once; only documents that share
    one are found, so null and empty texts find nothing and are not found. Ties go to the smaller doc_id. Rows without id are left out.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    queries = queries.where("query_id is not null").select(F.col("query_id").cast("long"), F.col("text").cast("string"))

    def frequencies(batches):
        for batch in text_chunks(batches):
            _, term, _, lengths = term_counts(batch["text"])
            terms, n = np.unique(term, return_counts=True)  # one more row holds the total length
            yield pa.record_batch([pa.array(np.append(terms, 0)), pa.array(np.append(n, lengths.sum()))], ["term", "n"])

    def query_terms(batches):
        for batch in text_chunks(batches):
            text, term, _, _ = term_counts(batch["text"])
            yield pa.record_batch([batch["query_id"].take(pa.array(text)), pa.array(term)], ["query_id", "term"])

    asked = queries.mapInArrow(query_terms, "query_id long, term long").distinct()
    wanted = asked.select("term").union(docs.sparkSession.range(1).select(F.col("id").alias("term")))
    counts = docs.mapInArrow(frequencies, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    counts = cut_lineage(counts.join(wanted, "term", "left_semi"))
    total, size = docs.agg(F.count(F.lit(1)), F.sum(F.octet_length("text"))).first()
    average = (counts.where("term = 0").agg(F.sum("n")).first()[0] or 0) / max(total, 1)
    shards = max(1, round((size or 0) / SHARD_BYTES))

    def search(batches):
        """Index the documents of each shard as they come, then answer the queries that follow them."""
        shard, counted, ids, index = None, [], [], None
        for batch in text_chunks(batches, limit=CHUNK_BYTES):
            place = batch["shard"].to_numpy()
            kind = 2 * place + batch["query_id"].is_valid().to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(kind)) + 1).tolist(), len(kind)]
            for start, stop in zip(cuts, cuts[1:]):
                some = batch.slice(start, stop - start)
                if place[start] != shard:
                    shard, counted, ids, index = place[start], [], [], None
                if kind[start] % 2 == 0:
                    counted.append(term_counts(some["text"]))
                    ids.append(some["doc_id"].to_numpy())
                elif ids:
                    if index is None:
                        index, ids, counted = ShardIndex(counted, average), [np.concatenate(ids)], []
                    yield answers(index, ids[0], some)

    def answers(index, ids, asked):
        found = []
        for terms, n in zip(asked["term"], asked["n"]):
            n = n.values.to_numpy()
            rows, scores = index.top(terms.values.to_numpy(), np.log(1 + (total - n + 0.5) / (n + 0.5)), k)
            best = np.lexsort((ids[rows], -scores))[:k]
            found.append((ids[rows[best]], scores[best]))
        query = np.repeat(asked["query_id"].to_numpy(), [len(docs) for docs, _ in found])
        return pa.record_batch([pa.array(query), *(pa.array(np.concatenate(part)) for part in zip(*found))], ["query_id", "doc_id", "score"])

    terms = (asked.join(counts, "term").groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct("term", "n"))).alias("terms"))
             .select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "query_id", "terms.term", "terms.n"))
    placed = docs.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")).unionByName(terms, allowMissingColumns=True)
    dealt = placed.repartitionById(shards, "shard").sortWithinPartitions("shard", F.col("query_id").isNotNull())
    found = dealt.mapInArrow(search, "query_id long, doc_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
