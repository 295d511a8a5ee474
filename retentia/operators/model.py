"""Churn-model building blocks: the stratified split, train-split statistics
(medians, modes, mean/std, one-hot categories), the preprocessing stage,
class weights, classification metrics and exact ROC-AUC.

Statistics are grouped aggregates; only their small results (a few numbers
per input column, the category lists, a split histogram) reach the driver,
where they become literals of the preprocessing SQL so the fitted pipeline
saves and loads as one ``PipelineModel``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import round_even
from ..schema import CATEGORICAL_MODEL_INPUTS, EVALUATION_THRESHOLDS, NUMERIC_MODEL_INPUTS
from ..session import materialize

SPLIT_SEED = 42
TEST_FRACTION = 0.22
SPLIT_BUCKET_BITS = 16
MAX_CATEGORIES = 100_000


# ------------------------------------------------------------ the split --

def split_hash(key: str = "snapshot_id", seed: int = SPLIT_SEED):
    """A 64-bit hash of the key and seed: a fixed pseudo-random order."""
    return F.xxhash64(F.col(key), F.lit(seed))


def stratified_split(labeled: DataFrame, label: str = "churn", key: str = "snapshot_id",
                     seed: int = SPLIT_SEED, test_fraction: float = TEST_FRACTION,
                     exact_below: int = 10_000) -> DataFrame:
    """Add ``split`` ('train'/'test'): per class, exactly round(f * n_c) rows
    with the smallest (hash, key) go to test.

    The cut point of each class is found by histograms of successive 16-bit
    slices of the hash (each at most 65,536 rows), narrowing to one bucket
    until at most ``exact_below`` rows remain there; those few are ranked on
    the driver. Only classes, keys and hashes are stored for that. The split
    itself is then a pure row predicate: no sort of a class, no join back.
    """
    rows = labeled.withColumn("_h", split_hash(key, seed))
    df = materialize(rows.select(label, key, "_h"))
    order_key = F.col("_h").bitwiseXOR(F.lit(-(1 << 63)))   # signed order as unsigned bits
    classes = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    cond_test = F.lit(False)
    for cls, n in classes.items():
        if cls is None:
            continue
        target = int(test_fraction * n + 0.5)
        if target == 0:
            continue
        in_class = F.col(label) == F.lit(cls)
        prefix = F.lit(True)
        below = 0
        bits = 0
        remaining = n
        while remaining > exact_below and bits < 64:
            shift = 64 - bits - SPLIT_BUCKET_BITS
            bucket = F.shiftrightunsigned(order_key, shift).bitwiseAND(F.lit((1 << SPLIT_BUCKET_BITS) - 1))
            hist = df.where(in_class & prefix).groupBy(bucket.alias("_b")).count().toArrow().sort_by("_b")
            sizes = hist["count"].to_numpy()
            upto = below + sizes.cumsum()
            at = int(np.searchsorted(upto, target))
            chosen, remaining, below = hist["_b"][at].as_py(), int(sizes[at]), int(upto[at] - sizes[at])
            prefix = prefix & (bucket == F.lit(chosen))
            bits += SPLIT_BUCKET_BITS
        edge = (df.where(in_class & prefix).select("_h", key).orderBy("_h", key)
                .limit(exact_below + 1).collect())
        h_cut, k_cut = edge[target - below - 1]["_h"], edge[target - below - 1][key]
        before_cut = (F.col("_h") < F.lit(h_cut)) | ((F.col("_h") == F.lit(h_cut)) & (F.col(key) <= F.lit(k_cut)))
        cond_test = cond_test | (in_class & before_cut)
    return rows.withColumn("split", F.when(cond_test, "test").otherwise("train")).drop("_h")


# -------------------------------------------------- train-split statistics --

def numeric_value(column: str):
    """Model value of a numeric input; booleans count as 0/1."""
    return F.col(column).cast("double")


def medians(train: DataFrame, columns=NUMERIC_MODEL_INPUTS) -> list[tuple[int, str, float | None]]:
    """Exact median of each input over non-null values.

    Equal values are counted first and dealt into ranges. The counts of the
    ranges tell which of them hold the middle ranks, and only these are
    searched, by running counts."""
    values = F.array(*[F.struct(F.lit(i).alias("i"), numeric_value(c).alias("value")) for i, c in enumerate(columns)])
    counts = train.select(F.inline(values)).where("value IS NOT NULL").groupBy("i", "value").count()
    counts = materialize(counts.repartitionByRange("i", "value").withColumn("range", F.spark_partition_id()))
    sizes: dict[int, list[tuple[int, int]]] = {}
    for r in counts.groupBy("i", "range").agg(F.sum("count").alias("n")).orderBy("i", "range").collect():
        sizes.setdefault(r["i"], []).append((r["range"], r["n"]))
    wanted = []
    for i, ranges in sizes.items():
        n, below = sum(size for _, size in ranges), 0
        for number, size in ranges:
            wanted += [(i, number, rank - below) for rank in ((n - 1) // 2, n // 2) if below <= rank < below + size]
            below += size
    ranks = train.sparkSession.createDataFrame(wanted, "i int, range int, rank long")
    upto = F.sum("count").over(Window.partitionBy("i", "range").orderBy("value"))
    searched = counts.join(F.broadcast(ranks.select("i", "range").distinct()), ["i", "range"]).withColumn("upto", upto)
    middle = searched.join(F.broadcast(ranks), ["i", "range"]).where("rank < upto AND rank >= upto - count")
    found = {r["i"]: r["median"] for r in middle.groupBy("i").agg(
        (F.min("value") * 0.5 + F.max("value") * 0.5).alias("median")).collect()}
    return [(i, c, found.get(i)) for i, c in enumerate(columns)]


def modes(train: DataFrame, columns=CATEGORICAL_MODEL_INPUTS) -> list[tuple[int, str, str | None, int | None]]:
    """Most frequent non-null value per column; ties go to the smallest."""
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    long = train.selectExpr(f"stack({len(columns)}, {pairs}) AS (feature, value)").where("value IS NOT NULL")
    counts = long.groupBy("feature", "value").count()
    w = Window.partitionBy("feature").orderBy(F.col("count").desc(), F.col("value").asc())
    best = {r["feature"]: r for r in counts.withColumn("_r", F.row_number().over(w)).where("_r = 1").collect()}
    return [(i, c, best[c]["value"] if c in best else None, best[c]["count"] if c in best else None)
            for i, c in enumerate(columns)]


@dataclass
class Preprocessing:
    """Learned statistics of the train split and the matrix layout."""
    medians: dict[str, float | None]
    modes: dict[str, str | None]
    means: dict[str, float]
    stds: dict[str, float]
    categories: dict[str, list[str]] = field(default_factory=dict)

    def slots(self) -> list[tuple[int, str, str]]:
        out = [(i, c, "numeric") for i, c in enumerate(NUMERIC_MODEL_INPUTS)]
        for c in CATEGORICAL_MODEL_INPUTS:
            for cat in self.categories.get(c, []):
                out.append((len(out), f"{c}_{cat}", "categorical"))
        return out

    def sql(self) -> str:
        """One SELECT that imputes, scales and one-hot encodes."""
        exprs = []
        for c in NUMERIC_MODEL_INPUTS:
            med = self.medians.get(c)
            raw = f"CAST(`{c}` AS DOUBLE)"
            imputed = f"coalesce({raw}, {_lit(med)})" if med is not None else raw
            std = self.stds.get(c) or 0.0
            mean = self.means.get(c)
            if mean is None or std == 0.0:
                scaled = f"CASE WHEN {imputed} IS NULL THEN NULL ELSE 0.0D END"
            else:
                scaled = f"({imputed} - {_lit(mean)}) / {_lit(std)}"
            exprs.append(f"{scaled} AS `_x_{c}`")
        for c in CATEGORICAL_MODEL_INPUTS:
            mode = self.modes.get(c)
            value = f"coalesce(`{c}`, {_str(mode)})" if mode is not None else f"`{c}`"
            for j, cat in enumerate(self.categories.get(c, [])):
                exprs.append(f"CASE WHEN {value} = {_str(cat)} THEN 1.0D ELSE 0.0D END AS `_oh_{c}_{j}`")
        return "SELECT *, " + ", ".join(exprs) + " FROM __THIS__"

    def input_columns(self) -> list[str]:
        cols = [f"_x_{c}" for c in NUMERIC_MODEL_INPUTS]
        for c in CATEGORICAL_MODEL_INPUTS:
            cols += [f"_oh_{c}_{j}" for j in range(len(self.categories.get(c, [])))]
        return cols

    def stages(self, features_col: str = "features"):
        return [SQLTransformer(statement=self.sql()),
                VectorAssembler(inputCols=self.input_columns(), outputCol=features_col,
                                handleInvalid="keep")]


def _lit(x: float) -> str:
    return f"CAST({float(x)!r} AS DOUBLE)"


def _str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def fit_preprocessing(train: DataFrame) -> Preprocessing:
    med = {c: v for _, c, v in medians(train)}
    mode = {c: v for _, c, v, _ in modes(train)}
    imputed = train.select(*[F.coalesce(numeric_value(c), F.lit(med[c])).alias(c) if med[c] is not None
                             else numeric_value(c).alias(c) for c in NUMERIC_MODEL_INPUTS],
                           *[F.coalesce(F.col(c), F.lit(mode[c])).alias(c) if mode[c] is not None
                             else F.col(c) for c in CATEGORICAL_MODEL_INPUTS])
    stats = imputed.agg(*[F.avg(c).alias(f"m_{c}") for c in NUMERIC_MODEL_INPUTS],
                        *[F.stddev_pop(c).alias(f"s_{c}") for c in NUMERIC_MODEL_INPUTS]).first()
    pairs = ", ".join(f"'{c}', `{c}`" for c in CATEGORICAL_MODEL_INPUTS)
    cats = (imputed.selectExpr(f"stack({len(CATEGORICAL_MODEL_INPUTS)}, {pairs}) AS (feature, value)")
            .where("value IS NOT NULL").distinct().limit(MAX_CATEGORIES + 1).collect())
    if len(cats) > MAX_CATEGORIES:
        raise ValueError("too many distinct categories for one-hot encoding")
    categories: dict[str, list[str]] = {}
    for r in cats:
        categories.setdefault(r["feature"], []).append(r["value"])
    for c in categories:
        categories[c] = sorted(categories[c], key=lambda s: s.encode("utf-8"))
    return Preprocessing(
        medians=med, modes=mode,
        means={c: stats[f"m_{c}"] for c in NUMERIC_MODEL_INPUTS},
        stds={c: stats[f"s_{c}"] for c in NUMERIC_MODEL_INPUTS},
        categories=categories)


# --------------------------------------------------------- class weights --

def class_counts(train: DataFrame, label: str = "churn") -> dict[int, int]:
    return {r[label]: r["count"] for r in train.groupBy(label).count().collect()}


def class_weight_rows(counts: dict[int, int]) -> list[tuple[str, int, int, float | None]]:
    n = sum(counts.values())
    n0, n1 = counts.get(0, 0), counts.get(1, 0)
    rows = []
    for c, nc in ((0, n0), (1, n1)):
        rows.append(("logistic", c, nc, n / (2 * nc) if nc else None))
    rows.append(("boosted_trees", 0, n0, 1.0))
    rows.append(("boosted_trees", 1, n1, float(max(1.0, n0 / max(n1, 1)))))
    return rows


def with_weights(df: DataFrame, counts: dict[int, int], model: str, label: str = "churn") -> DataFrame:
    weights = {cls: w for m, cls, _, w in class_weight_rows(counts) if m == model and w is not None}
    expr = F.lit(1.0)
    for cls, w in weights.items():
        expr = F.when(F.col(label) == cls, F.lit(w)).otherwise(expr)
    return df.withColumn("weight", expr)


# ---------------------------------------------------------------- metrics --

def confusion_metrics(scored: DataFrame, score: str, thresholds=EVALUATION_THRESHOLDS,
                      label: str = "churn") -> DataFrame:
    """Confusion counts and r4 rates at each threshold, in one pass."""
    y = F.col(label) == 1
    aggs = []
    for i, t in enumerate(thresholds):
        pred = F.col(score) >= t
        aggs += [F.count_if(~y & ~pred).alias(f"tn{i}"), F.count_if(~y & pred).alias(f"fp{i}"),
                 F.count_if(y & ~pred).alias(f"fn{i}"), F.count_if(y & pred).alias(f"tp{i}")]
    one = scored.agg(*aggs)
    rows = ", ".join(f"CAST({t!r} AS DOUBLE), tn{i}, fp{i}, fn{i}, tp{i}" for i, t in enumerate(thresholds))
    long = one.selectExpr(f"stack({len(thresholds)}, {rows}) AS (threshold, tn, fp, fn, tp)")
    return with_rates(long)


def with_rates(counts: DataFrame) -> DataFrame:
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))

    def ratio(num, den):
        return F.when(den == 0, F.lit(0.0)).otherwise(round_even(num / den, 4))
    return counts.select(
        *[c for c in counts.columns],
        ratio(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
        ratio(2 * tp, 2 * tp + fp + fn).alias("f1_score"))


#: Slices of the score range 0 to 1 that are ranked separately.
AUC_SLICES = 4096


def exact_auc(scored: DataFrame, score: str, label: str = "churn") -> DataFrame:
    """Exact ROC-AUC with tied scores counting one half, as one row with the
    class counts.

    Rows are first reduced to one per distinct score. Scores are cut into
    slices by a fixed function of the score, so the count of negatives below a
    score is the count in lower slices plus a running count within its own.
    Null scores rank below all others, NaN above.
    """
    value = F.col(score)
    slice_ = (F.when(value.isNull(), -1).when(F.isnan(value), AUC_SLICES)
              .otherwise(F.floor(F.greatest(F.lit(0.0), F.least(F.lit(1.0), value)) * AUC_SLICES)).cast("int"))
    per_score = scored.groupBy(score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    ).withColumn("_slice", slice_)
    below = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_score.groupBy("_slice").agg(F.sum("neg").alias("_slice_neg")).select(
        "_slice", F.coalesce(F.sum("_slice_neg").over(below), F.lit(0)).alias("_offset"))
    w = Window.partitionBy("_slice").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    # At most AUC_SLICES + 2 offsets are broadcast.
    cum = (per_score.withColumn("_below_in_slice", F.coalesce(F.sum("neg").over(w), F.lit(0)))
           .join(F.broadcast(offsets), "_slice"))
    pairs = F.col("pos") * (F.col("_below_in_slice") + F.col("_offset") + F.col("neg") * 0.5)
    totals = cum.agg(F.sum(pairs).alias("_wins"), F.sum("pos").alias("positives"),
                     F.sum("neg").alias("negatives"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_wins") / (F.col("positives") * F.col("negatives")))
    return totals.select(auc.alias("roc_auc_raw"),
                         F.coalesce(F.col("positives"), F.lit(0)).cast("long").alias("positives"),
                         F.coalesce(F.col("negatives"), F.lit(0)).cast("long").alias("negatives"))
