"""Feature steps. Fitted steps are ``pyspark.ml`` Estimator/Model pairs.

Every fit computes all of its statistics in one aggregation (or one pass of the
exact order-statistics plan), and every transform is a single projection, so a
chain of steps stays one whole-stage-codegen span at transform time.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from ferrule.functions.quantiles import exact_medians, long_format, nearest_rank_quantiles


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in set(exclude)]


class _Cols(Params):
    inputCols = Param(Params._dummy(), "inputCols", "columns the step reads and rewrites",
                      TypeConverters.toListString)

    def getInputCols(self) -> list[str]:
        return self.getOrDefault(self.inputCols)


class _State(Params):
    stateJson = Param(Params._dummy(), "stateJson", "fitted statistics as JSON", TypeConverters.toString)

    def state(self) -> dict:
        return json.loads(self.getOrDefault(self.stateJson))


def _present(df: DataFrame, cols: Sequence[str]) -> list[str]:
    have = set(df.columns)
    return [c for c in cols if c in have]


# Imputation ---------------------------------------------------------------------

class Imputer(Estimator, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    """Fill nulls with a per-column statistic: 'mean', 'median' (default), 'mode' or 'constant'.

    Medians are exact (the mean of the two middle values for an even count).
    NaN is a value, not a missing one. With ``addIndicator`` a
    ``{col}_was_missing`` 0/1 column is added for every fitted column.
    """

    strategy = Param(Params._dummy(), "strategy", "mean, median, mode or constant", TypeConverters.toString)
    fillValue = Param(Params._dummy(), "fillValue", "value for the constant strategy", TypeConverters.toFloat)
    addIndicator = Param(Params._dummy(), "addIndicator", "add was_missing flags", TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, inputCols=None, strategy="median", fillValue=0.0, addIndicator=False):
        super().__init__()
        self._setDefault(strategy="median", fillValue=0.0, addIndicator=False)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "ImputerModel":
        cols = self.getInputCols()
        strategy = self.getOrDefault(self.strategy)
        if strategy == "mean":
            row = df.agg(*[F.avg(c).alias(c) for c in cols]).first()
            fills = {c: row[c] for c in cols}
        elif strategy == "median":
            med = exact_medians(long_format(df, cols), ["column_name"], "value").collect()
            got = {r["column_name"]: r["median"] for r in med}
            fills = {c: got.get(c) for c in cols}
        elif strategy == "mode":
            fills = most_frequent(df, cols)
        elif strategy == "constant":
            fills = {c: self.getOrDefault(self.fillValue) for c in cols}
        else:
            raise ValueError(f"unknown imputation strategy {strategy!r}")
        return ImputerModel(inputCols=cols, stateJson=json.dumps(fills),
                            addIndicator=self.getOrDefault(self.addIndicator))


class ImputerModel(Model, _Cols, _State, DefaultParamsReadable, DefaultParamsWritable):
    addIndicator = Param(Params._dummy(), "addIndicator", "add was_missing flags", TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, inputCols=None, stateJson=None, addIndicator=False):
        super().__init__()
        self._setDefault(addIndicator=False)
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        fills = self.state()
        cols = _present(df, self.getInputCols())
        out = []
        for name in df.columns:
            fill = fills.get(name) if name in cols else None
            if fill is None:
                out.append(F.col(name))
                continue
            dt = df.schema[name].dataType
            if isinstance(dt, IntegralType) and isinstance(fill, float) and not fill.is_integer():
                out.append(F.coalesce(F.col(name).cast("double"), F.lit(fill)).alias(name))
            else:
                out.append(F.coalesce(F.col(name), F.lit(fill).cast(dt)).alias(name))
        if self.getOrDefault(self.addIndicator):
            out += [F.col(c).isNull().cast("int").alias(f"{c}_was_missing") for c in cols]
        return df.select(*out)


def most_frequent(df: DataFrame, cols: Sequence[str]) -> dict:
    """Most frequent non-null value per column, counted with one shuffle of (column, value) pairs."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [], list(cols), "column_name", "value").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("column_name").agg(
        F.min_by("value", F.struct(-F.col("n"), F.col("value"))).alias("value")).collect()
    got = {r["column_name"]: r["value"] for r in best}
    return {c: got.get(c) for c in cols}


# Clipping ----------------------------------------------------------------------

class OutlierClipper(Estimator, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    """Clip columns to fences fitted on the table.

    ``method='iqr'``: fences ``q1 - m·IQR`` and ``q3 + m·IQR``; otherwise the
    ``lower`` and ``upper`` quantiles. Quantiles are nearest-rank (element
    ``floor((n-1)q + 0.5)`` of the sorted non-null, non-NaN values), exact by
    default; ``relativeError > 0`` uses ``percentile_approx`` aimed at the same ranks.
    Null and NaN pass through.
    """

    method = Param(Params._dummy(), "method", "iqr or percentile", TypeConverters.toString)
    multiplier = Param(Params._dummy(), "multiplier", "IQR multiplier", TypeConverters.toFloat)
    lower = Param(Params._dummy(), "lower", "lower quantile", TypeConverters.toFloat)
    upper = Param(Params._dummy(), "upper", "upper quantile", TypeConverters.toFloat)
    relativeError = Param(Params._dummy(), "relativeError", "0 for exact quantiles", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, inputCols=None, method="iqr", multiplier=1.5, lower=0.01, upper=0.99, relativeError=0.0):
        super().__init__()
        self._setDefault(method="iqr", multiplier=1.5, lower=0.01, upper=0.99, relativeError=0.0)
        self._set(**self._input_kwargs)

    def _levels(self) -> tuple[float, float]:
        if self.getOrDefault(self.method) == "iqr":
            return 0.25, 0.75
        return self.getOrDefault(self.lower), self.getOrDefault(self.upper)

    def _fit(self, df: DataFrame) -> "ClipperModel":
        cols = self.getInputCols()
        ql, qh = self._levels()
        err = self.getOrDefault(self.relativeError)
        if err > 0:
            q = approx_nearest_rank(df, cols, {"lo": ql, "hi": qh}, err)
        else:
            rows = nearest_rank_quantiles(long_format(df, cols), ["column_name"], "value",
                                          {"lo": ql, "hi": qh}).collect()
            q = {r["column_name"]: (r["lo"], r["hi"]) for r in rows}
        bounds = {}
        for c in cols:
            if c not in q or q[c][0] is None:
                bounds[c] = None
                continue
            a, b = q[c]
            if self.getOrDefault(self.method) == "iqr":
                m = self.getOrDefault(self.multiplier)
                a, b = a - m * (b - a), b + m * (b - a)
            bounds[c] = [a, b]
        return ClipperModel(inputCols=cols, stateJson=json.dumps(bounds))


def approx_nearest_rank(df: DataFrame, cols: Sequence[str], levels: dict[str, float],
                        relative_error: float) -> dict[str, tuple]:
    """Approximate nearest-rank quantiles from ``percentile_approx``.

    Counting non-null values first lets the requested percentage point at the
    middle of the wanted rank, so the only deviation is the sketch's own error.
    """
    valid = {c: F.col(c).isNotNull() & ~F.isnan(F.col(c)) for c in cols}
    counts = df.agg(*[F.count_if(valid[c]).alias(c) for c in cols]).first()
    accuracy = max(1, int(round(1.0 / relative_error)))
    aggs = []
    for c in cols:
        n = counts[c]
        for name, q in levels.items():
            if n == 0:
                aggs.append(F.lit(None).cast("double").alias(f"{c}|{name}"))
                continue
            k = int((n - 1) * q + 0.5)
            pct = min(1.0, (k + 0.5) / n)
            aggs.append(F.percentile_approx(F.when(valid[c], F.col(c).cast("double")), F.lit(pct),
                                            F.lit(accuracy)).alias(f"{c}|{name}"))
    row = df.agg(*aggs).first()
    names = list(levels)
    return {c: tuple(row[f"{c}|{n}"] for n in names) for c in cols}


class ClipperModel(Model, _Cols, _State, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, inputCols=None, stateJson=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        bounds = self.state()
        cols = set(_present(df, self.getInputCols()))
        out = []
        for name in df.columns:
            b = bounds.get(name) if name in cols else None
            if b is None:
                out.append(F.col(name))
                continue
            x = F.col(name)
            lo, hi = F.lit(b[0]), F.lit(b[1])
            typ = df.schema[name].dataType
            out.append(F.when(x.isNull() | F.isnan(x), x)
                       .when(x < lo, lo.cast(typ)).when(x > hi, hi.cast(typ)).otherwise(x).alias(name))
        return df.select(*out)


# Scaling -----------------------------------------------------------------------

class MinMaxScaler(Estimator, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    """``(x - min) / (max - min)`` with bounds fitted on the table; 0 for a constant column."""

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "MinMaxScalerModel":
        cols = self.getInputCols()
        row = df.agg(*[F.min(c).alias(f"{c}|min") for c in cols],
                     *[F.max(c).alias(f"{c}|max") for c in cols]).first()
        bounds = {c: [_num(row[f"{c}|min"]), _num(row[f"{c}|max"])] for c in cols}
        return MinMaxScalerModel(inputCols=cols, stateJson=json.dumps(bounds))


def _num(v):
    return None if v is None else float(v)


def minmax_expr(x: Column, lo: Column, hi: Column) -> Column:
    """Null-preserving min-max scaling; a constant column (max = min) becomes 0."""
    return F.when(x.isNull(), F.lit(None).cast("double")).when(hi == lo, F.lit(0.0)).otherwise(
        (x.cast("double") - lo) / (hi - lo))


class MinMaxScalerModel(Model, _Cols, _State, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, inputCols=None, stateJson=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        bounds = self.state()
        cols = set(_present(df, self.getInputCols()))
        out = []
        for name in df.columns:
            b = bounds.get(name) if name in cols else None
            if b is None or b[0] is None:
                out.append(F.col(name) if b is None else F.lit(None).cast("double").alias(name))
                continue
            out.append(minmax_expr(F.col(name), F.lit(b[0]), F.lit(b[1])).alias(name))
        return df.select(*out)


# Selection ---------------------------------------------------------------------

def column_variances(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, variance): sample variance of non-null values, null under two values."""
    wide = df.agg(*[F.var_samp(F.col(c).cast("double")).alias(c) for c in cols])
    return wide.unpivot([], list(cols), "column_name", "variance")


def select_by_variance(df: DataFrame, cols: Sequence[str], threshold: float = 0.01) -> DataFrame:
    """(column_name, variance, kept): kept when the sample variance is strictly above ``threshold``."""
    v = column_variances(df, cols)
    return v.withColumn("kept", F.coalesce(F.col("variance") > F.lit(threshold), F.lit(False)))


class VarianceSelector(Estimator, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    """Drop candidate columns whose sample variance is not above ``threshold``; others pass."""

    threshold = Param(Params._dummy(), "threshold", "variance threshold", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, inputCols=None, threshold=0.01):
        super().__init__()
        self._setDefault(threshold=0.01)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "ColumnDropModel":
        rows = select_by_variance(df, self.getInputCols(), self.getOrDefault(self.threshold)).collect()
        drop = [r["column_name"] for r in rows if not r["kept"]]
        return ColumnDropModel(inputCols=drop)


class ColumnDropModel(Model, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.drop(*self.getInputCols())


def correlation_ranking(df: DataFrame, cols: Sequence[str], target: str, k: int | None = None) -> DataFrame:
    """(column_name, corr, rank, kept): Pearson correlation with ``target`` over pairwise-complete rows.

    ``corr`` is null when either side is constant. Rank by |corr| descending, ties
    and nulls by column order, nulls last; ``kept`` is rank <= k (all when k is None).
    """
    y = F.col(target).cast("double")
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        both = x.isNotNull() & y.isNotNull()
        xs, ys = F.when(both, x), F.when(both, y)
        corr = F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))
        sx, sy = F.stddev_samp(xs), F.stddev_samp(ys)
        aggs.append(F.when((sx == 0) | (sy == 0), F.lit(None).cast("double")).otherwise(corr).alias(c))
    wide = df.agg(*aggs)
    order = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(c), F.lit(i))])
    long = wide.unpivot([], list(cols), "column_name", "corr").withColumn(
        "__pos", F.element_at(order, F.col("column_name")))
    # The ranked table holds one row per candidate column, so one ordered window over it is tiny.
    from pyspark.sql import Window
    w = Window.partitionBy(F.lit(0)).orderBy(F.abs("corr").desc_nulls_last(), F.col("__pos"))
    ranked = long.withColumn("rank", F.row_number().over(w).cast("int"))
    kept = F.lit(True) if k is None else F.col("rank") <= F.lit(k)
    return ranked.select("column_name", "corr", "rank", kept.alias("kept"))


# Stateless expansions ---------------------------------------------------------------

def pairwise_interactions(df: DataFrame, cols: Sequence[str], degree: int = 2) -> DataFrame:
    """Add ``{a}_x_{b}`` for every pair a before b when degree >= 2; never triples."""
    if degree < 2:
        return df
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    return df.select("*", *[(F.col(a) * F.col(b)).alias(f"{a}_x_{b}") for a, b in pairs])


def power_features(df: DataFrame, cols: Sequence[str], degree: int = 3) -> DataFrame:
    """Add ``{col}_pow{d}`` for d in 2..degree."""
    return df.select("*", *[F.pow(F.col(c), F.lit(d)).alias(f"{c}_pow{d}")
                            for c in cols for d in range(2, degree + 1)])


def polynomial_terms(x0: Column, x1: Column, degree: int) -> Column:
    """All monomials x0^i x1^j up to ``degree``, bias first, within a degree by falling power of x0."""
    terms = []
    for t in range(degree + 1):
        for i in range(t, -1, -1):
            j = t - i
            term = F.lit(1.0)
            for _ in range(i):
                term = term * x0
            for _ in range(j):
                term = term * x1
            terms.append(term)
    return F.array(*terms)


# Encoders ------------------------------------------------------------------------

class TargetEncoderModel:
    """Smoothed mean target per category: ``(n·mean + s·g) / (n + s)``; unseen categories get g.

    The per-category table is a DataFrame (it grows with the number of
    categories), joined null-safely so that null is a category of its own.
    """

    def __init__(self, stats: dict[str, DataFrame], global_mean: Column | float, smoothing: float):
        self.stats = stats
        self.global_mean = global_mean
        self.smoothing = smoothing

    def transform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        out = df
        g = F.lit(self.global_mean)
        for c, table in self.stats.items():
            enc = table.select(F.col(c).alias(f"__cat_{c}"),
                               ((F.col("__sum") + self.smoothing * g) / (F.col("__n") + self.smoothing))
                               .alias(f"{c}_encoded"))
            out = out.join(enc, out[c].eqNullSafe(enc[f"__cat_{c}"]), "left").drop(f"__cat_{c}")
            out = out.withColumn(f"{c}_encoded", F.coalesce(F.col(f"{c}_encoded"), g))
        return out


def fit_target_encoder(df: DataFrame, cols: Sequence[str], label: str, smoothing: float = 1.0) -> TargetEncoderModel:
    g = df.agg(F.avg(F.col(label).cast("double"))).first()[0]
    stats = {c: df.groupBy(c).agg(F.sum(F.col(label).cast("double")).alias("__sum"),
                                  F.count(F.lit(1)).alias("__n")) for c in cols}
    return TargetEncoderModel(stats, g, smoothing)


class LabelEncoderModel:
    """Codes 0..k-1 for the sorted distinct non-null values of each column; unseen values become null."""

    def __init__(self, codes: dict[str, DataFrame]):
        self.codes = codes

    def transform(self, df: DataFrame) -> DataFrame:
        out = df
        for c, table in self.codes.items():
            t = table.select(F.col("value").alias(f"__val_{c}"), F.col("code").alias(f"__code_{c}"))
            out = out.join(t, out[c] == t[f"__val_{c}"], "left").drop(f"__val_{c}", c) \
                .withColumnRenamed(f"__code_{c}", c)
        return out


def fit_label_encoder(df: DataFrame, cols: Sequence[str]) -> LabelEncoderModel:
    """Sorted distinct values per column, numbered with one window per column over distinct values only."""
    from pyspark.sql import Window
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [], list(cols), "column_name", "value").where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    coded = long.withColumn("code", (F.row_number().over(w) - 1).cast("int"))
    return LabelEncoderModel({c: coded.where(F.col("column_name") == c).select("value", "code") for c in cols})


# Dates and images --------------------------------------------------------------

def decimal_year_to_date(x: Column) -> Column:
    """1 January of the year plus floor(f × days in year), f the three-digit fraction, in exact integers."""
    thousandths = F.round(x * F.lit(1000)).cast("long")
    year = F.floor(thousandths / F.lit(1000)).cast("int")
    frac = thousandths - year.cast("long") * F.lit(1000)
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    days = F.when(leap, F.lit(366)).otherwise(F.lit(365))
    offset = F.floor(frac * days / F.lit(1000)).cast("int")
    return F.date_add(F.make_date(year, F.lit(1), F.lit(1)), offset)


DIGIT_MEAN = 0.1307
DIGIT_STD = 0.3081


def normalize_pixels(pixels: Column, mean: float = DIGIT_MEAN, std: float = DIGIT_STD) -> Column:
    """Each pixel p becomes (p/255 - mean)/std, in the same order; null stays null."""
    return F.transform(pixels, lambda p: (p / F.lit(255.0) - F.lit(mean)) / F.lit(std))


def image_patches(pixels: Column, height: Column, width: Column, p: int) -> Column:
    """Array of non-overlapping p×p patches, row-major, each holding its pixels row-major."""
    per_row = F.floor(width / F.lit(p)).cast("int")
    n_patches = F.floor(height / F.lit(p)).cast("int") * per_row
    inner = F.sequence(F.lit(0), F.lit(p * p - 1))

    def patch(k):
        pr = F.floor(k / per_row)
        pc = k - pr * per_row
        return F.transform(inner, lambda i: F.element_at(
            pixels, ((pr * F.lit(p) + F.floor(i / F.lit(p))) * width + pc * F.lit(p) + i % F.lit(p) + 1).cast("int")))

    return F.transform(F.sequence(F.lit(0), n_patches - 1), patch)
