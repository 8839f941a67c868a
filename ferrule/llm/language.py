"""Language identification with a bidirectional gated recurrent network over bytes.

The network labels every byte of a text; a document's probabilities are the mean over its bytes.
It is trained in NumPy by backpropagation through time on a bounded sample of snippets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferrule.llm.words import text_bytes, text_chunks

HIDDEN, SEGMENT, BLOCK = 8, 128, 1024
PREDICTED = "doc_id long, lang_pred string, score double"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ByteGru:
    """Weights by name: for each direction d, table_d (byte to gate inputs), state_d and bias_d; out."""

    def __init__(self, languages: list[str], seed: int = 3):
        rng = np.random.default_rng(seed)
        self.languages, self.w = languages, {"out": rng.normal(0, 0.1, (2 * HIDDEN + 1, len(languages)))}
        for d in "fb":
            self.w |= {f"table_{d}": rng.normal(0, 0.3, (256, 3 * HIDDEN)), f"bias_{d}": np.zeros(HIDDEN),
                       f"state_{d}": rng.normal(0, 0.3, (HIDDEN, 3 * HIDDEN))}
        self.w = {k: v.astype(np.float32) for k, v in self.w.items()}

    def states(self, x: np.ndarray, d: str, trace: list | None = None) -> np.ndarray:
        """Hidden state after each byte of ``x`` (time, segment), read forwards or backwards."""
        table, state, bias = (self.w[f"{k}_{d}"] for k in ("table", "state", "bias"))
        h, out = np.zeros((x.shape[1], HIDDEN), np.float32), np.empty((*x.shape, HIDDEN), np.float32)
        for t in range(len(x)) if d == "f" else reversed(range(len(x))):
            given, past = table[x[t]], h @ state
            gates = _sigmoid(given[:, :2 * HIDDEN] + past[:, :2 * HIDDEN])
            keep, use = gates[:, :HIDDEN], gates[:, HIDDEN:]
            recalled = past[:, 2 * HIDDEN:] + bias
            new = np.tanh(given[:, 2 * HIDDEN:] + use * recalled)
            if trace is not None:
                trace.append((t, h, keep, use, recalled, new))
            h = new + keep * (h - new)
            out[t] = h
        return out

    def probabilities(self, x: np.ndarray, traces: dict | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Language probabilities of each byte, and the states they come from."""
        both = np.concatenate([self.states(x, d, None if traces is None else traces[d]) for d in "fb"]
                              + [np.ones((*x.shape, 1), np.float32)], axis=2)
        p = np.exp(both @ self.w["out"])
        return p / p.sum(axis=2, keepdims=True), both

    def gradients(self, x: np.ndarray, y: np.ndarray, real: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy of all bytes, by backpropagation through time."""
        traces = {"f": [], "b": []}
        p, both = self.probabilities(x, traces)
        p[:, np.arange(len(y)), y] -= 1
        p *= (real / real.sum())[:, :, None]
        g = {"out": np.einsum("tbh,tbc->hc", both, p)}
        back = p @ self.w["out"].T
        for i, d in enumerate("fb"):
            state, table = self.w[f"state_{d}"], np.zeros((256, 3 * HIDDEN), np.float32)
            g_state, g_bias, dh = np.zeros_like(state), np.zeros(HIDDEN, np.float32), 0
            for t, h, keep, use, recalled, new in reversed(traces[d]):
                dh = dh + back[t, :, i * HIDDEN:(i + 1) * HIDDEN]
                d_new = dh * (1 - keep) * (1 - new * new)
                d_in = np.concatenate([dh * (h - new) * keep * (1 - keep),
                                       d_new * recalled * use * (1 - use), d_new], axis=1)
                d_past = d_in.copy()
                d_past[:, 2 * HIDDEN:] *= use
                np.add.at(table, x[t], d_in)
                g_state += h.T @ d_past
                g_bias += d_past[:, 2 * HIDDEN:].sum(axis=0)
                dh = dh * keep + d_past @ state.T
            g |= {f"table_{d}": table, f"state_{d}": g_state, f"bias_{d}": g_bias}
        return g

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 250, batch: int = 128, rate: float = 0.02,
            seed: int = 4) -> ByteGru:
        """Adam steps over random batches of snippets ``x`` (time, snippet), zero bytes at their end."""
        rng = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in range(2))
        for step in range(1, steps + 1):
            pick = rng.integers(0, x.shape[1], batch)
            for k, g in self.gradients(x[:, pick], y[pick], (x[:, pick] > 0).astype(np.float32)).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                self.w[k] -= (rate * (1 - step / (steps + 1)) * mean[k] / (1 - 0.9 ** step)
                              / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-7)).astype(np.float32)
        return self

    def pooled(self, raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Mean probabilities over all bytes of each text; texts are read in segments of SEGMENT bytes."""
        sizes = np.diff(bounds)
        parts = -(-sizes // SEGMENT)
        owner = np.repeat(np.arange(len(sizes)), parts)
        part = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = bounds[owner] + part * SEGMENT
        lengths = np.minimum(bounds[owner + 1] - starts, SEGMENT)
        sums = np.zeros((len(sizes), len(self.languages)))
        steps = np.arange(SEGMENT)[:, None]
        for at in range(0, len(owner), BLOCK):
            some = slice(at, at + BLOCK)
            real = steps < lengths[some]
            x = np.where(real, raw[np.minimum(starts[some] + steps, len(raw) - 1)], 0)
            np.add.at(sums, owner[some], np.einsum("tbc,tb->bc", self.probabilities(x)[0], real.astype(np.float32)))
        return sums / np.maximum(sizes, 1)[:, None]


def held_out(doc_id: Column) -> Column:
    """One document in four, chosen by a checksum of its id, is never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def fit_languages(docs: DataFrame, per_language: int = 400, snippet: int = 64, seed: int = 11) -> ByteGru | None:
    """Learn from a snippet of ``per_language`` documents of each language, held-out ones left out.

    The documents with the smallest seeded hashes are taken and the snippet starts at a hashed place.
    Returns None when no document has both a language and a text.
    """
    known = docs.where("lang is not null and doc_id is not null and char_length(text) > 0").where(
        ~held_out(F.col("doc_id")))
    draw = F.xxhash64(F.lit(seed), "doc_id")
    # thin out frequent languages before ranking, so that no task ranks more than a few times the sample; the counts
    # hold one row for each output of the network, so they go to the texts and no text is shuffled
    counts = known.groupBy("lang").agg(F.count(F.lit(1)).alias("known"))
    known = known.join(F.broadcast(counts), "lang").where(F.pmod(draw, F.lit(1 << 30)) * F.col("known") < 3 * per_language * (1 << 30))
    place = F.pmod(draw, F.greatest(F.char_length("text") - snippet, F.lit(1))).cast("int") + 1
    order = Window.partitionBy("lang").orderBy("draw", "doc_id", "snippet")
    rows = (known.select("lang", "doc_id", draw.alias("draw"), F.substring("text", place, snippet).alias("snippet"))
            .withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language).collect())
    if not rows:
        return None
    rows.sort(key=lambda r: (r["lang"], r["n"]))
    languages = sorted({r["lang"] for r in rows})
    x = np.zeros((snippet, len(rows)), np.int64)
    for i, r in enumerate(rows):
        part = np.frombuffer(r["snippet"].encode()[:snippet], np.uint8)
        x[:len(part), i] = part
    return ByteGru(languages).fit(x, np.array([languages.index(r["lang"]) for r in rows]))


def predict_languages(docs: DataFrame, model: ByteGru | None) -> DataFrame:
    """Language of every whole text of ``docs`` (doc_id, text): doc_id, lang_pred, score.

    ``score`` is the mean probability of the predicted language. A text that is null or has no
    letter is ``und`` with score 0, as is every text without a model. Repeated rows are predicted each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            names, scores = ["und"] * batch.num_rows, [0.0] * batch.num_rows
            if model:
                p = model.pooled(*text_bytes(batch["text"]))
                for i, text in enumerate(batch["text"].to_pylist()):
                    if any(map(str.isalpha, text or "")):
                        names[i], scores[i] = model.languages[int(p[i].argmax())], float(p[i].max())
            yield pa.record_batch([batch["doc_id"], pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                  ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PREDICTED)
