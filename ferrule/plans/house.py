"""House price jobs: the ridge and lasso family, descent methods and penalty search."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from ferrule.operators import linear
from ferrule.operators.features import MinMaxScaler, decimal_year_to_date
from ferrule.operators.neighbours import nearest_earlier
from ferrule.operators.sampling import fold_of, minibatch_sample
from ferrule.functions.quantiles import exact_medians
from ferrule.functions.ranking import row_rank
from ferrule.plans.common import HOUSE_FEATURES, houses

ALPHA_GRID = [float(a) for a in np.logspace(-4, 4, 20)]
LASSO_PATH_ALPHAS = [0.001, 0.01, 0.05, 0.1, 0.5]


def scaled_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sales with the five features min-max scaled by train-sheet bounds."""
    df = houses(spark, data_dir)
    model = MinMaxScaler(inputCols=HOUSE_FEATURES).fit(df.where(F.col("sheet") == "train"))
    return model.transform(df)


def house_design(spark: SparkSession, data_dir: str, sheet: str = "train") -> DataFrame:
    """Rows of one sheet with a known house age: sale_no, the scaled features and unit_price."""
    df = scaled_houses(spark, data_dir)
    return df.where((F.col("sheet") == sheet) & F.col("house_age").isNotNull()).select(
        "sale_no", *HOUSE_FEATURES, "unit_price")


def house_ridge_loss(spark: SparkSession, data_dir: str, theta=(1.0,) * 5, lam: float = 0.01) -> DataFrame:
    return linear.ridge_loss(house_design(spark, data_dir), HOUSE_FEATURES, "unit_price", theta, lam)


def house_ridge_gradient(spark: SparkSession, data_dir: str, theta=(1.0,) * 5, lam: float = 0.01) -> DataFrame:
    return linear.ridge_gradient(house_design(spark, data_dir), HOUSE_FEATURES, "unit_price", theta, lam)


def house_batch_gradient_descent(spark: SparkSession, data_dir: str, alpha: float = 0.1, iterations: int = 1000,
                                 lam: float = 0.01) -> DataFrame:
    g = linear.gram(house_design(spark, data_dir), HOUSE_FEATURES, "unit_price")
    rows = linear.batch_gradient_descent(g, lam, alpha, iterations)
    schema = StructType([StructField("iteration", IntegerType()), StructField("theta", ArrayType(DoubleType())),
                         StructField("loss", DoubleType()), StructField("loss_sq", DoubleType())])
    return spark.createDataFrame(rows, schema)


def _sampled_batches(design: DataFrame, batch_size: int, steps: int, seed: int, key: str, xcols, ycol,
                     first_step: int) -> dict:
    """Rows of every step's minibatch, in rank order; the result is bounded by steps × batch size."""
    chosen = minibatch_sample(design.select(key), key, batch_size, steps, seed, rank_col="rank",
                              first_step=first_step)
    rows = chosen.join(design, key).select("step", "rank", *xcols, ycol).collect()
    by_step: dict[int, list] = {}
    for r in rows:
        by_step.setdefault(r["step"], []).append(r)
    out = {}
    for t, rs in by_step.items():
        rs.sort(key=lambda r: r["rank"])
        out[t] = (np.array([[float(r[c]) for c in xcols] for r in rs]), np.array([float(r[ycol]) for r in rs]),
                  np.array([r["rank"] for r in rs]))
    return out


def _prefix(batches: dict, b: int) -> dict:
    return {t: (x[ranks <= b], y[ranks <= b]) for t, (x, y, ranks) in batches.items()}


SGD_SCHEMA = StructType([StructField("step", IntegerType()), StructField("theta", ArrayType(DoubleType())),
                         StructField("loss_sq", DoubleType()), StructField("test_error", DoubleType())])


def house_minibatch_sgd(spark: SparkSession, data_dir: str, batch_size: int = 1, steps: int = 1000,
                        lam: float = 0.01, schedule: str = "constant", seed: int = 0) -> DataFrame:
    train = house_design(spark, data_dir).persist()
    test = house_design(spark, data_dir, "test")
    g_train = linear.gram(train, HOUSE_FEATURES, "unit_price")
    g_test = linear.gram(test, HOUSE_FEATURES, "unit_price")
    batches = _prefix(_sampled_batches(train, batch_size, steps, seed, "sale_no", HOUSE_FEATURES, "unit_price", 1),
                      batch_size)
    rows = linear.minibatch_descent(batches, g_train, g_test, lam, schedule, steps)
    train.unpersist()
    return spark.createDataFrame(rows, SGD_SCHEMA)


def house_sgd_sweep(spark: SparkSession, data_dir: str, steps: int = 1000, seed: int = 0) -> DataFrame:
    """One minibatch run per (schedule, batch size, λ); smaller batches are prefixes of the largest draw."""
    train = house_design(spark, data_dir).persist()
    test = house_design(spark, data_dir, "test")
    g_train = linear.gram(train, HOUSE_FEATURES, "unit_price")
    g_test = linear.gram(test, HOUSE_FEATURES, "unit_price")
    sizes = [1, 10, 100]
    drawn = _sampled_batches(train, max(sizes), steps, seed, "sale_no", HOUSE_FEATURES, "unit_price", 1)
    out = []
    for schedule in ["constant", "inv_sqrt", "inv"]:
        for b in sizes:
            batches = _prefix(drawn, b)
            for lam in [0.0, 0.01, 0.1]:
                last = linear.minibatch_descent(batches, g_train, g_test, lam, schedule, steps)[-1]
                out.append((schedule, b, lam, last[2], last[3]))
    train.unpersist()
    schema = "schedule string, batch_size int, lambda double, loss_sq double, test_error double"
    return spark.createDataFrame(out, schema)


def _weights_frame(spark: SparkSession, names, w, b) -> DataFrame:
    rows = [(n, float(v)) for n, v in zip(names, w)] + [("intercept", float(b))]
    return spark.createDataFrame(rows, "feature string, weight double")


def house_ridge_fit(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    g = linear.gram(house_design(spark, data_dir), HOUSE_FEATURES, "unit_price")
    w, b = linear.ridge_solve(g, alpha)
    return _weights_frame(spark, HOUSE_FEATURES, w, b)


def house_lasso_fit(spark: SparkSession, data_dir: str, alpha: float = 0.01) -> DataFrame:
    g = linear.gram(house_design(spark, data_dir), HOUSE_FEATURES, "unit_price")
    w, b = linear.lasso_solve(g, alpha)
    rows = [(n, float(v), bool(abs(v) <= 1e-8)) for n, v in zip(HOUSE_FEATURES, w)] + [
        ("intercept", float(b), bool(abs(b) <= 1e-8))]
    return spark.createDataFrame(rows, "feature string, weight double, is_zero boolean")


def house_lasso_path(spark: SparkSession, data_dir: str, alphas=tuple(LASSO_PATH_ALPHAS)) -> DataFrame:
    g = linear.gram(house_design(spark, data_dir), HOUSE_FEATURES, "unit_price")
    rows = []
    for a in alphas:
        w, b = linear.lasso_solve(g, a)
        nz = int(sum(abs(v) > 1e-8 for v in w))
        rows += [(float(a), n, float(v), nz) for n, v in zip(HOUSE_FEATURES, w)] + [(float(a), "intercept", float(b), nz)]
    return spark.createDataFrame(rows, "alpha double, feature string, weight double, n_nonzero int")


def house_coefficient_table(spark: SparkSession, data_dir: str) -> DataFrame:
    g = linear.gram(house_design(spark, data_dir), HOUSE_FEATURES, "unit_price")
    rows = []
    for model, (w, b) in [("ridge", linear.ridge_solve(g, 1.0)), ("lasso", linear.lasso_solve(g, 0.01))]:
        order = sorted(range(len(w)), key=lambda j: (-abs(w[j]), HOUSE_FEATURES[j]))
        rank = {j: i + 1 for i, j in enumerate(order)}
        rows += [(model, HOUSE_FEATURES[j], float(w[j]), float(abs(w[j])), rank[j]) for j in range(len(w))]
        rows.append((model, "intercept", float(b), float(abs(b)), None))
    return spark.createDataFrame(rows, "model string, feature string, weight double, abs_weight double, rank int")


def _fold_frame(design: DataFrame, key: str, k: int) -> DataFrame:
    n = design.count()
    ranked = row_rank(design, [key], name="__r")
    return ranked.withColumn("fold", fold_of(F.col("__r") - 1, n, k)).drop("__r")


def cv_scores(grams: dict, alphas, solver) -> list[tuple[float, float]]:
    """Mean validation MSE over folds for each alpha; training statistics are total minus fold."""
    total = None
    for g in grams.values():
        total = g if total is None else Gram_add(total, g)
    out = []
    for a in alphas:
        mses = []
        for f in sorted(grams):
            w, b = solver(total - grams[f], a)
            mses.append(grams[f].sse(w, b) / grams[f].n)
        out.append((a, float(np.mean(mses))))
    return out


def Gram_add(a: linear.Gram, b: linear.Gram) -> linear.Gram:
    return linear.Gram(a.n + b.n, a.sx + b.sx, a.sy + b.sy, a.xx + b.xx, a.xy + b.xy, a.yy + b.yy)


def house_grid_search_cv(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ridge penalty by 10-fold CV: folds from all train sales in sale_no order, design rows as in the ridge fit."""
    train_all = houses(spark, data_dir).where(F.col("sheet") == "train").select("sale_no")
    folds = _fold_frame(train_all, "sale_no", k)
    design = house_design(spark, data_dir).join(folds, "sale_no")
    grams = linear.grams_by(design, "fold", HOUSE_FEATURES, "unit_price")
    scores = cv_scores(grams, ALPHA_GRID, linear.ridge_solve)
    best = min(range(len(scores)), key=lambda i: (scores[i][1], i))
    rows = [(a, m, i == best) for i, (a, m) in enumerate(scores)]
    return spark.createDataFrame(rows, "alpha double, mean_mse double, chosen boolean")


SELECTION_FEATURES = HOUSE_FEATURES + ["year", "month", "day"]


def house_price_selection(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ridge and lasso penalties chosen by 10-fold search on train, refitted, scored on the test sheet."""
    df = houses(spark, data_dir).where(F.col("house_age").isNotNull())
    d = decimal_year_to_date(F.col("transaction_date"))
    df = df.withColumn("year", F.year(d)).withColumn("month", F.month(d)).withColumn("day", F.dayofmonth(d))
    scaler = MinMaxScaler(inputCols=SELECTION_FEATURES).fit(df.where(F.col("sheet") == "train"))
    scaled = scaler.transform(df).select("sale_no", "sheet", *SELECTION_FEATURES, "unit_price").persist()
    train = scaled.where(F.col("sheet") == "train")
    test = scaled.where(F.col("sheet") == "test")
    grams = linear.grams_by(_fold_frame(train, "sale_no", k), "fold", SELECTION_FEATURES, "unit_price")
    full = None
    for g in grams.values():
        full = g if full is None else Gram_add(full, g)
    results = []
    for model, solver in [("ridge", linear.ridge_solve), ("lasso", linear.lasso_solve)]:
        scores = cv_scores(grams, ALPHA_GRID, solver)
        best = min(range(len(scores)), key=lambda i: (scores[i][1], i))
        alpha = scores[best][0]
        w, b = solver(full, alpha)
        e = F.col("unit_price") - linear.linear_score(SELECTION_FEATURES, w, b)
        y = F.col("unit_price")
        results.append(test.agg(
            F.lit(model).alias("model"), F.lit(alpha).alias("best_alpha"),
            F.avg(e * e).alias("test_mse"),
            F.try_divide(F.sqrt(F.sum(e * e)), F.sqrt(F.sum(y * y))).alias("relative_l2"),
            F.try_divide(F.sqrt(F.sum(F.pow(e, 4))), F.sqrt(F.sum(F.pow(y, 4)))).alias("relative_l2_sq")))
    out = results[0].unionByName(results[1])
    return out




def house_price_intervals(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """Predicted unit price of every test sale with its 95 percent interval."""
    g = linear.gram(house_design(spark, data_dir), HOUSE_FEATURES, "unit_price")
    predicted, sd = linear.ridge_intervals(g, alpha, [F.col(c).cast("double") for c in HOUSE_FEATURES])
    rows = house_design(spark, data_dir, "test").select("sale_no", "unit_price", predicted.alias("predicted"), sd.alias("sd"))
    rows = rows.withColumns({"low": F.col("predicted") - 1.96 * F.col("sd"), "high": F.col("predicted") + 1.96 * F.col("sd")})
    return rows.withColumn("inside", F.col("unit_price").between(F.col("low"), F.col("high")))


def price_model_backtest(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """Errors of the ridge price model in every month, fitted on the sales of earlier months only.

    Spark sums the sales by month; the models of all months then follow from running totals of those few rows.
    """
    sales = houses(spark, data_dir).where(F.col("house_age").isNotNull())
    month = F.trunc(decimal_year_to_date(F.col("transaction_date")), "month")
    sales = sales.select(month.alias("month"), "unit_price", *[F.col(c).cast("double").alias(c) for c in HOUSE_FEATURES])
    bounds = sales.groupBy("month").agg(*[f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in HOUSE_FEATURES])
    months = [(r["month"], *np.array(r[1:], dtype=float).reshape(2, -1)) for r in bounds.orderBy("month").collect()]
    schema = "month date, n_train long, baseline double, intercept double, weights array<double>"
    # Sums are taken from the first month's lows, since coordinates vary little around large values.
    origin = months[0][1] if months else np.zeros(len(HOUSE_FEATURES))
    near = sales.select("month", "unit_price", *[(F.col(c) - F.lit(float(o))).alias(c) for c, o in zip(HOUSE_FEATURES, origin)])
    sums = linear.grams_by(near, "month", HOUSE_FEATURES, "unit_price")
    models, earlier, low, high = [], None, None, None
    for when, least, most in months:
        if earlier is not None:
            width = high - low
            scale = np.divide(1.0, width, out=np.zeros_like(width), where=width > 0)
            w, b = linear.ridge_solve(earlier.rescaled(low - origin, scale), alpha)
            w = w * scale
            models.append((when, int(earlier.n), float(earlier.sy / earlier.n), float(b - w @ (low - origin)), w.tolist()))
        earlier = sums[when] if earlier is None else earlier + sums[when]
        low, high = (least, most) if low is None else (np.minimum(low, least), np.maximum(high, most))
    judged = near.join(spark.createDataFrame(models, schema), "month")
    predicted = sum((F.col("weights")[j] * F.col(c) for j, c in enumerate(HOUSE_FEATURES)), F.col("intercept"))
    judged = judged.select("month", "n_train", (predicted - F.col("unit_price")).alias("error"),
                           (F.col("baseline") - F.col("unit_price")).alias("plain")).withColumn("size", F.abs("error"))
    report = judged.groupBy("month").agg(
        F.first("n_train").alias("n_train"), F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"), F.avg("error").alias("bias"),
        F.sqrt(F.avg(F.col("plain") * F.col("plain"))).alias("baseline_rmse"))
    middle = exact_medians(judged, ["month"], "size", "median_error").drop("n")
    return report.join(middle, "month").select("month", "n_train", "n_test", "rmse", "median_error", "bias", "baseline_rmse")


def comparable_sales(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Every sale with its k nearest earlier sales, and the median of their unit prices as its estimate."""
    sales = houses(spark, data_dir).select(F.col("sale_no").alias("id"), F.col("transaction_date").alias("date"),
                                           "latitude", "longitude", F.col("unit_price").alias("value"))
    prices = F.array_sort(F.transform("nearest", lambda x: x["value"]))
    n = F.size("nearest")
    middle = (F.get(prices, F.floor((n - 1) / 2).cast("int")) + F.get(prices, F.floor(n / 2).cast("int"))) / 2
    return nearest_earlier(sales, k).select(
        F.col("id").alias("sale_no"), F.col("value").alias("unit_price"), F.transform("nearest", lambda x: x["id"]).alias("comparables"),
        F.get("nearest", n - 1)["metres"].alias("furthest_m"), middle.alias("estimate"))
