"""Trees compared with a direct recursive NumPy grower written from the split rules."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from ferrule.plans import points as pp
from tests.conftest import assert_same_rows, rows_of


def _imp(y, loss, classes=None):
    if loss in ("gini", "entropy"):
        p = np.array([(y == c).mean() for c in classes])
        if loss == "gini":
            return 1 - (p * p).sum()
        p = p[p > 0]
        return -(p * np.log2(p)).sum()
    if loss == "mse":
        return y.var()
    return np.abs(y - np.median(y)).mean()


def _value(y, loss, classes):
    if loss in ("gini", "entropy"):
        counts = [(y == c).sum() for c in classes]
        return classes[int(np.argmax(counts))]
    return np.median(y) if loss == "mae" else y.mean()


def grow(x, y, loss, min_sample, max_depth):
    classes = sorted(set(y)) if loss in ("gini", "entropy") else None
    nodes = {}

    def rec(idx, node, depth):
        ys = y[idx]
        imp = _imp(ys, loss, classes)
        nodes[node] = {"value": _value(ys, loss, classes), "split": None}
        if depth >= max_depth or len(idx) <= min_sample or round(imp, 12) <= 0:
            return
        best = None
        for f in range(x.shape[1]):
            vals = np.unique(x[idx, f])
            for v in vals[:-1]:
                if not np.isfinite(v):
                    continue
                left, right = idx[x[idx, f] <= v], idx[x[idx, f] > v]
                c = (len(left) * _imp(y[left], loss, classes) + len(right) * _imp(y[right], loss, classes)) / len(idx)
                k = (round(c, 12), f, v)
                if best is None or k < best:
                    best = k
        if best is None or not best[0] < round(imp, 12):
            return
        _, f, v = best
        nodes[node]["split"] = (f, v)
        rec(idx[x[idx, f] <= v], 2 * node, depth + 1)
        rec(idx[x[idx, f] > v], 2 * node + 1, depth + 1)

    rec(np.arange(len(y)), 1, 0)
    return nodes


def predict(nodes, row):
    node = 1
    while nodes[node]["split"] is not None:
        f, v = nodes[node]["split"]
        node = 2 * node + (0 if row[f] <= v else 1)
    return node, nodes[node]["value"]


@pytest.fixture(scope="module")
def toy(sf_dir):
    return pd.read_parquet(f"{sf_dir}/toy_points.parquet")


@pytest.mark.parametrize("loss", ["gini", "entropy"])
def test_classification_tree(spark, sf_dir, toy, loss):
    cls = toy[toy.dataset == "cls"]
    tr = cls[cls.sheet == "train"]
    nodes = grow(tr[["x0", "x1"]].to_numpy(), tr.y.to_numpy(), loss, 5, 10)
    got = {r.point_id: (r.leaf, r.prediction) for r in pp.classification_tree(spark, sf_dir, loss).collect()}
    for r in cls.itertuples():
        assert got[r.point_id] == predict(nodes, [r.x0, r.x1])


@pytest.mark.parametrize("loss,job", [("mse", pp.regression_tree), ("mae", pp.median_regression_tree)])
def test_regression_trees(spark, sf_dir, toy, loss, job):
    reg = toy[toy.dataset == "reg"]
    tr = reg[reg.sheet == "train"]
    nodes = grow(tr[["x0"]].to_numpy(), tr.y.to_numpy(), loss, 5, 10)
    got = {r.point_id: (r.leaf, r.prediction) for r in job(spark, sf_dir).collect()}
    for r in reg.itertuples():
        leaf, value = predict(nodes, [r.x0])
        assert got[r.point_id][0] == leaf and np.isclose(got[r.point_id][1], value)


def test_node_table_round_trip(spark, sf_dir):
    direct = {r.point_id: (r.leaf, r.prediction) for r in pp.classification_tree(spark, sf_dir).collect()}
    routed = pp.tree_predict(spark, sf_dir).collect()
    assert routed and all(direct[r.point_id] == (r.leaf, r.prediction) for r in routed)


def test_gbm_l2_first_round(spark, sf_dir, toy):
    reg = toy[toy.dataset == "reg"]
    tr = reg[reg.sheet == "train"]
    nodes = grow(tr[["x0"]].to_numpy(), tr.y.to_numpy(), "mse", 5, 3)
    got = pp.gbm_l2(spark, sf_dir, rounds=1).toPandas().set_index("point_id")
    for r in reg.itertuples():
        assert np.isclose(got.loc[r.point_id, "f"], 0.1 * predict(nodes, [r.x0])[1])


CASES = [
    (pp.census_group_entropy, pp.GROUP_ENTROPY_SQL),
    (pp.census_group_gini, pp.GROUP_GINI_SQL),
    (pp.house_group_dispersion, pp.GROUP_DISPERSION_SQL),
    (pp.census_leaf_values, pp.LEAF_VALUES_SQL),
    (pp.point_pseudo_residuals, pp.PSEUDO_RESIDUALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, sf_dir, job, sql):
    assert_same_rows(rows_of(job(spark, sf_dir)), duck.execute(sql).fetchall())
