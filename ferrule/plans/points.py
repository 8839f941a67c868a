"""Jobs over the toy point sets and group impurities: trees, boosting and their evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.functions.quantiles import exact_medians
from ferrule.functions.ranking import join_null_safe
from ferrule.operators import trees as tr
from ferrule.plans.common import census, houses, points
from ferrule.plans.tables import CENSUS_CLEAN_SQL

CLS_FEATURES = ["x0", "x1"]
REG_FEATURES = ["x0"]

GROUP_ENTROPY_SQL = f"""
WITH c AS ({CENSUS_CLEAN_SQL}), k AS (SELECT occupation, over_50k, count(*) AS m FROM c GROUP BY ALL),
t AS (SELECT occupation, sum(m) AS n FROM k GROUP BY ALL)
SELECT k.occupation, n, -sum((m / n) * log2(m / n)) AS entropy
FROM k JOIN t ON k.occupation IS NOT DISTINCT FROM t.occupation GROUP BY k.occupation, n
"""
GROUP_GINI_SQL = f"""
WITH c AS ({CENSUS_CLEAN_SQL}), k AS (SELECT occupation, over_50k, count(*) AS m FROM c GROUP BY ALL),
t AS (SELECT occupation, sum(m) AS n FROM k GROUP BY ALL)
SELECT k.occupation, n, 1 - sum((m / n) * (m / n)) AS gini
FROM k JOIN t ON k.occupation IS NOT DISTINCT FROM t.occupation GROUP BY k.occupation, n
"""
GROUP_DISPERSION_SQL = """
WITH m AS (SELECT store_count, median(unit_price) AS med FROM house_sales GROUP BY store_count)
SELECT store_count, count(*) AS n, var_pop(unit_price) AS mse, avg(abs(unit_price - med)) AS mae
FROM house_sales JOIN m USING (store_count) GROUP BY store_count
"""
LEAF_VALUES_SQL = f"""
WITH c AS ({CENSUS_CLEAN_SQL}),
k AS (SELECT occupation, over_50k, count(*) AS m, min(person_id) AS first_id FROM c GROUP BY ALL),
best AS (SELECT occupation, over_50k FROM (
  SELECT *, row_number() OVER (PARTITION BY occupation ORDER BY m DESC, first_id) AS rn FROM k) WHERE rn = 1)
SELECT c.occupation, best.over_50k AS most_common, avg(hours_per_week) AS mean_hours,
       median(hours_per_week) AS median_hours
FROM c JOIN best ON c.occupation IS NOT DISTINCT FROM best.occupation GROUP BY c.occupation, best.over_50k
"""
PSEUDO_RESIDUALS_SQL = """
SELECT point_id, 0.5 * x0 AS f, 0.5 * x0 - y AS grad_l2, -y / (1 + exp(0.5 * x0 * y)) AS grad_logistic
FROM toy_points WHERE dataset = 'cls'
"""


# Impurity summaries -------------------------------------------------------------------

def _class_counts(df: DataFrame, group: str, label: str) -> DataFrame:
    k = df.groupBy(group, label).agg(F.count(F.lit(1)).alias("m"))
    t = k.groupBy(group).agg(F.sum("m").alias("n"))
    return join_null_safe(k, t, group)


def census_group_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    j = _class_counts(census(spark, data_dir), "occupation", "over_50k")
    p = F.col("m") / F.col("n")
    return j.groupBy("occupation", "n").agg((-F.sum(F.when(p > 0, p * F.log2(p)).otherwise(0.0))).alias("entropy"))


def census_group_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    j = _class_counts(census(spark, data_dir), "occupation", "over_50k")
    p = F.col("m") / F.col("n")
    return j.groupBy("occupation", "n").agg((F.lit(1.0) - F.sum(p * p)).alias("gini"))


def house_group_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    df = houses(spark, data_dir)
    med = exact_medians(df, ["store_count"], "unit_price", "med").drop("n")
    return df.join(med, "store_count").groupBy("store_count").agg(
        F.count(F.lit(1)).alias("n"), F.var_pop("unit_price").alias("mse"),
        F.avg(F.abs(F.col("unit_price") - F.col("med"))).alias("mae"))


def census_leaf_values(spark: SparkSession, data_dir: str) -> DataFrame:
    df = census(spark, data_dir)
    k = df.groupBy("occupation", "over_50k").agg(F.count(F.lit(1)).alias("m"), F.min("person_id").alias("first_id"))
    best = k.groupBy("occupation").agg(F.min_by("over_50k", F.struct(-F.col("m"), F.col("first_id"))).alias("most_common"))
    med = exact_medians(df, ["occupation"], "hours_per_week", "median_hours").drop("n")
    stats = df.groupBy("occupation").agg(F.avg("hours_per_week").alias("mean_hours"))
    out = join_null_safe(join_null_safe(stats, best, "occupation"), med, "occupation", "left")
    return out.select("occupation", F.col("most_common").cast("int"), "mean_hours", "median_hours")


def point_pseudo_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    p = points(spark, data_dir, "cls")
    f = F.lit(0.5) * F.col("x0")
    return p.select("point_id", f.alias("f"), tr.gradient_l2(f, F.col("y")).alias("grad_l2"),
                    tr.gradient_logistic(f, F.col("y")).alias("grad_logistic"))


# Trees on the point sets ----------------------------------------------------------------

def cls_tree(spark: SparkSession, data_dir: str, loss: str = "gini", min_sample: int = 5, max_depth: int = 10):
    train = points(spark, data_dir, "cls").where(F.col("sheet") == "train")
    return tr.grow_tree(train, CLS_FEATURES, "y", loss, min_sample, max_depth)


def reg_tree(spark: SparkSession, data_dir: str, loss: str = "mse", min_sample: int = 5, max_depth: int = 10):
    train = points(spark, data_dir, "reg").where(F.col("sheet") == "train")
    return tr.grow_tree(train, REG_FEATURES, "y", loss, min_sample, max_depth)


def _predict_points(df: DataFrame, tree: tr.Tree) -> DataFrame:
    leaf = tree.route()
    return df.select("point_id", "sheet", leaf.alias("leaf"), tree.value_of(leaf).alias("prediction"), "y")


def classification_tree(spark: SparkSession, data_dir: str, loss: str = "gini") -> DataFrame:
    tree = cls_tree(spark, data_dir, loss)
    return _predict_points(points(spark, data_dir, "cls"), tree).drop("y")


def regression_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return _predict_points(points(spark, data_dir, "reg"), reg_tree(spark, data_dir)).drop("y")


def median_regression_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return _predict_points(points(spark, data_dir, "reg"), reg_tree(spark, data_dir, "mae")).drop("y")


def tree_node_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.createDataFrame(cls_tree(spark, data_dir).node_rows(), tr.NODE_TABLE_SCHEMA)


def route_with_node_table(nodes: DataFrame, rows: DataFrame, features: list[str]) -> DataFrame:
    """Route rows through a stored node table (collected: a tree has at most 2^(depth+1) nodes)."""
    tree = tr.Tree.from_rows(nodes.collect(), features)
    leaf = tree.route()
    return rows.select("point_id", leaf.alias("leaf"), tree.value_of(leaf).alias("prediction"))


def tree_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes = tree_node_table(spark, data_dir)
    test = points(spark, data_dir, "cls").where(F.col("sheet") == "test")
    return route_with_node_table(nodes, test, CLS_FEATURES)


def best_split(spark: SparkSession, data_dir: str, loss: str = "gini") -> DataFrame:
    tree = cls_tree(spark, data_dir, loss, min_sample=0, max_depth=1)
    root = tree.nodes[1]
    schema = "feature string, threshold double, impurity double, gain double, n_left bigint, n_right bigint"
    if root.is_leaf:
        return spark.createDataFrame([], schema)
    left, right = tree.nodes[2], tree.nodes[3]
    child = (left.n * left.impurity + right.n * right.impurity) / root.n
    row = (CLS_FEATURES[root.feature], float(root.threshold), float(child), float(root.impurity - child),
           int(left.n), int(right.n))
    return spark.createDataFrame([row], schema)


def holdout_sweep(spark: SparkSession, data_dir: str, depths=range(1, 11)) -> DataFrame:
    """Train/test accuracy per max depth; a depth-d tree is the depth-10 tree cut at depth d."""
    tree = cls_tree(spark, data_dir, "gini", 5, max(depths))
    p = points(spark, data_dir, "cls")
    aggs = []
    for d in depths:
        ok = (tree.predict(depth_limit=d) == F.col("y")).cast("double")
        aggs.append(F.avg(F.when(F.col("sheet") == "train", ok)).alias(f"tr{d}"))
        aggs.append(F.avg(F.when(F.col("sheet") == "test", ok)).alias(f"te{d}"))
    row = p.agg(*aggs).first()
    rows = [(d, row[f"tr{d}"], row[f"te{d}"]) for d in depths]
    return spark.createDataFrame(rows, "max_depth int, train_accuracy double, test_accuracy double")


def decision_surface(spark: SparkSession, data_dir: str, step: float = 0.1, pad: float = 1.0) -> DataFrame:
    """Predicted class on a regular mesh covering the points with a margin."""
    p = points(spark, data_dir, "cls")
    b = p.agg(F.min("x0"), F.max("x0"), F.min("x1"), F.max("x1")).first()
    lo0, hi0, lo1, hi1 = b[0] - pad, b[1] + pad, b[2] - pad, b[3] + pad
    n0, n1 = tr.mesh_size(lo0, hi0, step), tr.mesh_size(lo1, hi1, step)
    tree = cls_tree(spark, data_dir)
    mesh = spark.range(n0 * n1).select((F.col("id") / n1).cast("int").alias("i"), (F.col("id") % n1).cast("int").alias("j"))
    mesh = mesh.select("i", "j", (F.lit(lo0) + F.col("i") * F.lit(step)).alias("x0"),
                       (F.lit(lo1) + F.col("j") * F.lit(step)).alias("x1"))
    return mesh.select("i", "j", "x0", "x1", tree.predict([F.col("x0"), F.col("x1")]).alias("prediction"))


def _with_train_flag(df: DataFrame):
    return F.col("sheet") == "train"


def gbm_l2(spark: SparkSession, data_dir: str, rounds: int = 10) -> DataFrame:
    p = points(spark, data_dir, "reg")
    out = tr.boost(p, "point_id", REG_FEATURES, "y", _with_train_flag(p), tr.gradient_l2, rounds)
    return out.join(p.select("point_id", "sheet"), "point_id").select("point_id", "sheet", "round", "f")


def gbm_logistic(spark: SparkSession, data_dir: str, rounds: int = 10) -> DataFrame:
    p = points(spark, data_dir, "cls")
    out = tr.boost(p, "point_id", CLS_FEATURES, "y", _with_train_flag(p), tr.gradient_logistic, rounds)
    return out.join(p.select("point_id", "sheet"), "point_id").select(
        "point_id", "sheet", "round", "f", F.when(F.col("f") >= 0, 1).otherwise(-1).alias("prediction"))


# Evaluation --------------------------------------------------------------------------------

def _cls_predictions(spark, data_dir) -> DataFrame:
    return _predict_points(points(spark, data_dir, "cls"), cls_tree(spark, data_dir))


def _reg_predictions(spark, data_dir) -> DataFrame:
    return _predict_points(points(spark, data_dir, "reg"), reg_tree(spark, data_dir))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _cls_predictions(spark, data_dir)
    return p.groupBy("sheet").agg(F.count(F.lit(1)).alias("n"),
                                  F.count_if(F.col("prediction") == F.col("y")).alias("n_correct")).withColumn(
        "accuracy", F.col("n_correct") / F.col("n"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per (sheet, true, predicted), every pair of the sheet's classes present, zeros included."""
    p = _cls_predictions(spark, data_dir)
    counts = p.groupBy("sheet", F.col("y").alias("true_class"), F.col("prediction").alias("predicted_class")).agg(
        F.count(F.lit(1)).alias("count"))
    classes = p.select("sheet", F.col("y").alias("c")).union(p.select("sheet", F.col("prediction").alias("c"))).distinct()
    grid = classes.withColumnRenamed("c", "true_class").join(classes.withColumnRenamed("c", "predicted_class"), "sheet")
    return grid.join(counts, ["sheet", "true_class", "predicted_class"], "left").select(
        "sheet", "true_class", "predicted_class", F.coalesce(F.col("count"), F.lit(0)).alias("count"))


def mean_squared_error(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _reg_predictions(spark, data_dir)
    e = F.col("y") - F.col("prediction")
    return p.groupBy("sheet").agg(F.count(F.lit(1)).alias("n"), F.avg(e * e).alias("mse"))


def relative_l2_error(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _reg_predictions(spark, data_dir)
    e = F.col("y") - F.col("prediction")
    y = F.col("y")
    return p.groupBy("sheet").agg(
        F.try_divide(F.sqrt(F.sum(e * e)), F.sqrt(F.sum(y * y))).alias("relative_l2"),
        F.try_divide(F.sqrt(F.sum(F.pow(e, 4))), F.sqrt(F.sum(F.pow(y, 4)))).alias("relative_l2_sq"))
