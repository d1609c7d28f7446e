"""Training jobs: split, fit, evaluate on held-out rows and store the model with its metadata."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.models import metrics, prepare
from tessera.models.store import load_meta, load_model, save_model

SEED = 42


def hash_split(df: DataFrame, cols: Sequence[str], test_fraction: float = 0.2, seed: int = SEED) -> Column:
    """True for held-out rows: a repeatable 80/20 split on a hash of ``cols`` (no shuffle, no sort)."""
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in cols]), F.lit(10_000))
    return h < F.lit(int(test_fraction * 10_000))


def sequential_cutoff(df: DataFrame, col: str, test_fraction: float = 0.2):
    """Smallest value v such that rows with ``col >= v`` are about the last ``test_fraction`` of rows.

    Only one row per distinct ``col`` value (e.g. per month) reaches the driver, so a period is never
    split between the parts.
    """
    counts = sorted((r[0], r[1]) for r in df.groupBy(col).count().collect() if r[0] is not None)
    total = sum(c for _, c in counts)
    tail, cut = 0, None
    for value, c in reversed(counts):
        if cut is not None and tail >= test_fraction * total:
            break
        tail += c
        cut = value
    return cut


def require_two_classes(df: DataFrame, label: str) -> None:
    r = df.agg(F.count_if(F.col(label).cast("double") == 1).alias("pos"),
               F.count_if(F.col(label).cast("double") == 0).alias("neg")).first()
    if not r["pos"] or not r["neg"]:
        raise ValueError(f"label {label!r} has a single class in the training rows "
                         f"({r['pos']} positive, {r['neg']} negative); a classifier needs both")


def cache_spread(df: DataFrame, partition_rows: int = 500_000, stored: bool = False) -> DataFrame:
    """``df`` cached and materialized for iterative fits, with at least one partition per core and about
    ``partition_rows`` rows in each at most.

    A stored table may hold many millions of rows in a few small files, as equal values take little room there. Every
    pass of a fit would then read gigabytes per task, so a large input is dealt out by its rows before it is cached. A
    small input is cached first, so the plan above it runs once, and dealt out only if it has fewer partitions than cores.

    Spark sorts rows before it deals them out evenly, as a repeated task may get its rows in another order. Few tasks read
    a stored table, so each would sort a large part of it. ``stored`` says that ``df`` only reads, filters and projects
    stored files: their order is fixed, so its rows are dealt out by their position, without a sort.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    parts = math.ceil(df.count() / partition_rows)
    if parts > cores:
        spread = (_deal_by_position(df, parts) if stored else df.repartition(parts)).persist()
        spread.count()
        return spread
    cached = df.persist()
    cached.count()
    if cached.rdd.getNumPartitions() >= cores:
        return cached
    spread = cached.repartition(cores).persist()
    spread.count()
    cached.unpersist()
    return spread


def _deal_by_position(df: DataFrame, parts: int) -> DataFrame:
    position = F.pmod(F.monotonically_increasing_id(), F.lit(parts)).cast("int")
    return df.withColumn("__part", position).repartitionById(parts, F.col("__part")).drop("__part")


def _with_label(df: DataFrame, label: str) -> DataFrame:
    return df.withColumn("__label", F.col(label).cast("double"))


def train_classifier(df: DataFrame, label: str, features: Sequence[str], holdout: Column | None,
                     kind: str = "logistic", stored: bool = False, keep: Callable[[DataFrame], DataFrame] | None = None,
                     **params):
    """Fit on the training part, score the held-out part and compute its metrics.

    Returns ``(model, metrics, scored_holdout, meta)``; ``holdout=None`` trains and scores on all rows. ``stored`` is
    that of ``cache_spread``. ``keep`` may store the scored rows and return a scan of them, with the label and
    ``__prob``; the metrics then read what was stored, and no row is scored twice.
    """
    data = _with_label(df, label).withColumn("__holdout", holdout if holdout is not None else F.lit(False))
    # The fit reads no other columns, and they would take room in the cache.
    train = cache_spread((data.filter(~F.col("__holdout")) if holdout is not None else data).select(*features, "__label"),
                         stored=stored)
    try:
        require_two_classes(train, "__label")
    except ValueError:
        train.unpersist()
        raise
    if kind == "gbt":
        est = GBTClassifier(labelCol="__label", featuresCol="features", seed=SEED,
                            maxIter=params.get("maxIter", 20), maxDepth=params.get("maxDepth", 4))
    else:
        est = LogisticRegression(labelCol="__label", featuresCol="features", maxIter=params.get("maxIter", 100),
                                 regParam=params.get("regParam", 0.0))
    model = prepare.fit(train, features, est)
    train.unpersist()
    test = data.filter(F.col("__holdout")) if holdout is not None else data
    scored = score_classifier(model, test)
    if keep is not None:
        scored = keep(scored)
    m = metrics.classification_metrics(scored, label, "__prob")
    meta = {"label": label, "label_type": dict(df.dtypes)[label], "features": list(features), "metrics": m,
            "loss_history": _loss_history(model)}
    return model, m, scored, meta


def score_classifier(model, df: DataFrame) -> DataFrame:
    out = model.transform(df).withColumn("__prob", metrics.prob_of_one("probability"))
    return out


def _loss_history(model) -> list[float]:
    last = model.stages[-1]
    try:
        return list(last.summary.objectiveHistory)
    except Exception:
        return []


def train_regressor(df: DataFrame, label: str, features: Sequence[str], holdout: Column | None,
                    solver: str = "normal", **params):
    """Linear regression; held-out metrics and meta.

    The ``normal`` solver fits in one distributed pass over the data (X'X is aggregated, which suits
    the few features used here); ``l-bfgs`` iterates and keeps the per-iteration training loss.
    """
    data = _with_label(df, label).withColumn("__holdout", holdout if holdout is not None else F.lit(False))
    train = data.filter(~F.col("__holdout"))
    est = LinearRegression(labelCol="__label", featuresCol="features", solver=solver,
                           maxIter=params.get("maxIter", 100), regParam=params.get("regParam", 0.0))
    train = cache_spread(train)
    numeric, _ = prepare.split_kinds(train, features)
    values = [F.col(c).cast("double") for c in numeric]
    means, constant = {}, []
    if numeric:
        found = train.agg(*[F.struct(F.avg(v), F.min(v), F.max(v)) for v in values]).first()
        means = {c: mean for c, (mean, _, _) in zip(numeric, found)}
        constant = [c for c, (_, low, high) in zip(numeric, found) if low == high]
    model = prepare.fit(train, features, est, constant=constant)
    train.unpersist()
    test = data.filter(F.col("__holdout"))
    scored = model.transform(test)
    m = metrics.regression_metrics(scored, "__label", "prediction")
    lr = model.stages[-1]
    meta = {"label": label, "label_type": dict(df.dtypes)[label], "features": list(features), "metrics": m,
            "training_means": means, "coefficients": list(map(float, lr.coefficients)),
            "intercept": float(lr.intercept), "loss_history": _loss_history(model)}
    return model, m, scored, meta


def train_kmeans(df: DataFrame, features: Sequence[str], k: int = 5, max_iter: int = 200):
    """Standardize (mean 0, unit variance over training rows), then k-means by squared distance."""
    from pyspark.ml import Pipeline
    stages = [VectorAssembler(inputCols=list(features), outputCol="__raw"),
              StandardScaler(inputCol="__raw", outputCol="features", withMean=True, withStd=True),
              KMeans(featuresCol="features", k=k, seed=SEED, maxIter=max_iter, tol=1e-9, predictionCol="__cluster")]
    train = cache_spread(df)
    model = Pipeline(stages=stages).fit(train)
    train.unpersist()
    return model


def store(ws, name: str, model, meta: dict) -> None:
    save_model(ws.spark, ws.model_path(name), model, meta)


def ensure(ws, name: str, train_job):
    """Load model ``name`` and its metadata, training it first when no current copy is stored."""
    meta = load_meta(ws.spark, ws.model_path(name))
    if meta is None:
        train_job()
        meta = load_meta(ws.spark, ws.model_path(name))
    return load_model(ws.model_path(name)), meta
