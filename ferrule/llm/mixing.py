"""Mix sources to target weights by splitting exact block quotas among output shards.

Every source is cut into hashed blocks of documents. A source's quota is a number of whole
block draws whose words come as near as blocks allow to its target. The quotas of all sources are
split between two halves of the output shards by a multivariate hypergeometric draw, then
each half again, until every shard has its own quota; a shard then draws disjoint blocks from
the source's permuted block list and shuffles their documents locally.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrule.llm.words import WORD_PATTERN
from ferrule.session import fresh_path

BLOCKS_PER_SOURCE = 1024
MAX_DRAWS = 10**9  # a hypergeometric draw takes no more; very many sources get fewer blocks each
BROADCAST_BLOCKS = 250_000
PLAN = "__mix_plan"


def source_targets(sizes: list[int], weights: list[float], max_repeats: int = 3) -> list[float]:
    """Share the total size by weight; what exceeds ``max_repeats`` times a source is reshared."""
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        total = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / total > max_repeats * sizes[i]}
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / total
            break
        for i in full:
            targets[i] = float(max_repeats * sizes[i])
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def block_copies(sizes: np.ndarray, target: float, max_repeats: int = 3) -> np.ndarray:
    """How often to draw each block, in the given order, so that the words near ``target``."""
    total = int(sizes.sum())
    copies = np.full(len(sizes), min(max_repeats, int(target // total)) if total else 0)
    left = round(target) - int(copies @ sizes)
    for _ in range(max_repeats):
        for i in np.flatnonzero((sizes > 0) & (sizes <= left)):
            if sizes[i] <= left and copies[i] < max_repeats:
                copies[i] += 1
                left -= int(sizes[i])
    more = np.flatnonzero((sizes > 0) & (sizes < 2 * left) & (copies < max_repeats))
    if len(more):  # one draw too many is nearer than one too few
        copies[more[np.argmin(sizes[more])]] += 1
    return copies


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Quota of each source in each shard; the parts of a source add up to its quota exactly."""
    if shards == 1:
        return [quotas]
    left = shards // 2
    taken = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards)
    return split_quotas(taken, left, rng) + split_quotas(quotas - taken, shards - left, rng)


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _planned(docs: DataFrame, weights: tuple[float, ...], max_repeats: int, shards: int, seed: int) -> DataFrame:
    """``docs`` with a struct column: size, source_size, target and the shard of each copy."""
    spark = docs.sparkSession
    source = docs["source"].cast("string")
    size = F.coalesce(F.regexp_count(docs["text"], F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    block = F.pmod(F.xxhash64(F.lit(seed), docs["doc_id"]), F.lit(BLOCKS_PER_SOURCE)).cast("int")
    blocks = _stored(docs.select(source.alias("source"), block.alias("block"), size.alias("size"))
                     .groupBy("source", "block").agg(F.sum("size").alias("size")), "mix-blocks")

    # the driver holds a size, a target and the shard quotas of each source, but no blocks
    totals = sorted(blocks.groupBy("source").agg(F.sum("size")).collect(), key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [r[1] for r in totals]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], max_repeats)
    per_source = BLOCKS_PER_SOURCE
    while per_source > 1 and per_source * max_repeats * len(sizes) >= MAX_DRAWS:
        per_source //= 2
    wanted = spark.createDataFrame([(r[0], i, r[1], float(t)) for i, (r, t) in enumerate(zip(totals, targets))],
                                   "name string, nth long, source_size long, target double")

    def draw(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        nth = table["nth"][0].as_py()
        table = table.take(pa.array(np.random.default_rng([seed, nth]).permutation(table.num_rows)))
        copies = block_copies(table["size"].to_numpy(), table["target"][0].as_py(), max_repeats)
        places: list[list[int]] = [[] for _ in copies]
        drawn = [i for turn in range(max_repeats) for i in np.flatnonzero(copies > turn)]
        for place, i in enumerate(drawn):
            places[i].append(place)
        return table.select(["source", "block", "nth", "source_size", "target"]).append_column(
            "places", pa.array(places, pa.list_(pa.int64())))

    coarse = blocks.groupBy("source", F.pmod("block", F.lit(per_source)).alias("block")).agg(F.sum("size").alias("size"))
    draws = _stored(coarse.join(wanted, F.col("source").eqNullSafe(F.col("name"))).drop("name").groupBy("nth").applyInArrow(
        draw, "source string, block int, nth long, source_size long, target double, places array<long>"), "mix-draws")
    quotas = np.zeros(len(sizes), np.int64)
    for nth, n in draws.groupBy("nth").agg(F.sum(F.size("places"))).collect():
        quotas[nth] = n
    ends = np.cumsum(split_quotas(quotas, shards, np.random.default_rng(seed)), axis=0).T
    ends = spark.createDataFrame([(i, e.tolist()) for i, e in enumerate(ends)], "nth long, ends array<long>")
    # a draw goes to the shard in whose share of the source's list it stands
    plan = draws.join(ends, "nth").select("source", "block", "source_size", "target", F.transform(
        "places", lambda place: F.size(F.filter("ends", lambda end: end <= place))).alias("shards"))
    plan = plan.select(F.struct("*").alias(PLAN))
    if draws.count() <= BROADCAST_BLOCKS:
        plan = F.broadcast(plan)
    joined = docs.join(plan, source.eqNullSafe(F.col(f"{PLAN}.source"))
                       & (F.pmod(block, F.lit(per_source)) == F.col(f"{PLAN}.block")), "left")
    return joined.withColumn(PLAN, F.col(PLAN).withField("size", size))


def mixture_report(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_repeats: int = 3,
                   shards: int = 64, seed: int = 7) -> DataFrame:
    """What the mixture takes of every document of ``docs`` (doc_id, source, text).

    Returns doc_id, size (words; a null text has none), source_size, target (words wanted of
    the source), taken (words drawn, repeats counted) and shards (the output shard of each
    copy). Sources in code point order, null last, get ``weights`` in turn. Repeated rows count
    each; an empty table gives an empty result. Other columns of ``docs`` are ignored.
    """
    p = F.col(PLAN)
    return _planned(docs, weights, max_repeats, shards, seed).select(
        docs["doc_id"], p["size"].alias("size"), p["source_size"].alias("source_size"), p["target"].alias("target"),
        (p["size"] * F.size(p["shards"])).alias("taken"), p["shards"].alias("shards"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_repeats: int = 3,
                    shards: int = 64, seed: int = 7) -> DataFrame:
    """The mixture itself: the columns of ``docs``, a row for each drawn copy, in shuffled shards.

    Rows are range-partitioned by shard and a seeded random number, so shards of any size are
    shuffled by many tasks. Edge cases are those of ``mixture_report``.
    """
    drawn = _planned(docs, weights, max_repeats, shards, seed).select(
        *[docs[c] for c in docs.columns], F.posexplode(F.col(PLAN)["shards"]).alias("__copy", "__shard"))
    order = [F.col("__shard"), F.xxhash64(F.lit(seed + 1), docs["doc_id"], F.col("__copy"))]
    return drawn.repartitionByRange(*order).sortWithinPartitions(*order).drop("__copy", "__shard")
