"""Dense networks as column expressions, and the softmax head.

A small network's weights (a model, bounded by its layer sizes) are read once
and written into the plan as literals, so scoring stays inside whole-stage
code generation with no Python worker.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def load_dense_layers(params: DataFrame, version: str) -> list[tuple[np.ndarray, np.ndarray]]:
    """[(W, b)] per layer from (model_version, layer, out_index, in_index, weight); in_index -1 is the bias."""
    rows = params.where(F.col("model_version") == version).dropDuplicates(
        ["layer", "out_index", "in_index"]).select("layer", "out_index", "in_index", "weight").collect()
    if not rows:
        raise ValueError(f"no weights for model version {version!r}")
    layers = {}
    for r in rows:
        layers.setdefault(r["layer"], []).append(r)
    out = []
    for k in sorted(layers):
        rs = layers[k]
        n_out = max(r["out_index"] for r in rs) + 1
        n_in = max(r["in_index"] for r in rs) + 1
        w = np.zeros((n_out, n_in))
        b = np.zeros(n_out)
        for r in rs:
            if r["in_index"] < 0:
                b[r["out_index"]] = r["weight"]
            else:
                w[r["out_index"], r["in_index"]] = r["weight"]
        out.append((w, b))
    return out


def _matrix_literal(w: np.ndarray) -> Column:
    return F.array(*[F.array(*[F.lit(float(v)) for v in row]) for row in w])


def _unit(h: Column, last: bool):
    def unit(r):
        z = F.aggregate(F.zip_with(r["w"], h, lambda a, x: a * x), r["b"], lambda acc, v: acc + v)
        return z if last else F.greatest(z, F.lit(0.0))
    return unit


def dense_logits(inputs: Column | Sequence[Column], layers: list[tuple[np.ndarray, np.ndarray]]) -> Column:
    """Logits of a ReLU network (hidden layers ReLU, last layer linear) as an array<double> column.

    Each layer is one ``transform`` over its weight rows, written once as an array
    literal, so the expression grows with the parameter count, not with its square.
    """
    h = inputs if isinstance(inputs, Column) else F.array(*[c.cast("double") for c in inputs])
    for i, (w, b) in enumerate(layers):
        rows = F.arrays_zip(_matrix_literal(w).alias("w"), F.array(*[F.lit(float(v)) for v in b]).alias("b"))
        last = i == len(layers) - 1

        h = F.transform(rows, _unit(h, last))
    return h


def softmax(logits: Column) -> Column:
    """Softmax computed after subtracting the largest logit, so it cannot overflow."""
    m = F.array_max(logits)
    exps = F.transform(logits, lambda v: F.exp(v - m))
    total = F.aggregate(exps, F.lit(0.0), lambda acc, v: acc + v)
    return F.transform(exps, lambda v: v / total)


def argmax(values: Column) -> Column:
    """0-based index of the first largest value."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def log_softmax_at(logits: Column, index: Column) -> Column:
    """log softmax(logits)[index] = logit[index] − logsumexp(logits), stable."""
    m = F.array_max(logits)
    lse = m + F.log(F.aggregate(F.transform(logits, lambda v: F.exp(v - m)), F.lit(0.0), lambda a, v: a + v))
    return F.element_at(logits, (index + 1).cast("int")) - lse


def prediction_columns(logits: Column) -> list[Column]:
    probs = softmax(logits)
    return [probs.alias("probabilities"), argmax(logits).alias("prediction"), F.array_max(probs).alias("confidence")]
