"""Churn-model jobs: split, train-split statistics, the logistic baseline and
boosted trees, scoring, evaluation, saving and loading, the end-to-end
training run and guarded retraining.

A fitted model is one ``PipelineModel`` (preprocessing SQL, vector
assembler, classifier) saved under a model folder; scoring anywhere loads it
once and applies it as a narrow transform.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numeric import r4, round_even
from ..operators import model as mdl
from ..operators.boosting import TreeParams, boost, prepared
from ..operators.clusters import assign_clusters
from ..operators.enrich import Scorer, score_and_enrich
from ..operators.joins import batch_sizes, large_keys
from ..operators.thresholds import LARGE_BATCH_ROWS
from ..schema import (BASELINE_THRESHOLD, CUSTOMER_ROW_COLUMNS, DEFAULT_LABEL_THRESHOLD, MODEL_INPUTS,
                      SNAPSHOT_COLUMNS, SNAPSHOT_KEY_COLUMNS)
from .. import storage
from ..session import checkpoint_root, ensure_checkpoint_dir, materialize, saved, scratch_path
from ..sources.tables import table_path
from . import snapshots as snap

GUARDRAIL_AUC = 0.78


LOGISTIC_MAX_ITER = 1200


# --------------------------------------------------------------- inputs --

def features_table(spark: SparkSession, base_dir: str, extra=()) -> DataFrame:
    """Current snapshot rows with the eight derived features, and nothing that needs a score."""
    return snap.with_features(spark, base_dir, [*CUSTOMER_ROW_COLUMNS, *extra])


def labeled_split(features: DataFrame) -> DataFrame:
    """Labeled rows with their 'train'/'test' split."""
    return mdl.stratified_split(features.where(F.col("churn").isNotNull()))


def stratified_split(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write which labeled snapshots train the models and which test them."""
    split = labeled_split(snap.deduplicated(spark, base_dir, columns=["churn"])).select(
        "snapshot_id", "churn", "split")
    return saved(split, target_dir or scratch_path(spark, "training-split"))


def _train_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    split = labeled_split(features_table(spark, base_dir))
    return split.where(F.col("split") == "train")


def impute_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = mdl.medians(_train_rows(spark, base_dir))
    return spark.createDataFrame(rows, "position int, feature string, median double")


def impute_categorical(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = mdl.modes(_train_rows(spark, base_dir))
    return spark.createDataFrame(rows, "position int, feature string, mode string, rows bigint")


def standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    prep = mdl.fit_preprocessing(_train_rows(spark, base_dir))
    from ..schema import NUMERIC_MODEL_INPUTS
    rows = [(i, c, prep.means[c], prep.stds[c]) for i, c in enumerate(NUMERIC_MODEL_INPUTS)]
    return spark.createDataFrame(rows, "position int, feature string, mean double, std double")


def one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    prep = mdl.fit_preprocessing(_train_rows(spark, base_dir))
    rows = [(f, cat, j) for f, cats in prep.categories.items() for j, cat in enumerate(cats)]
    return spark.createDataFrame(rows, "feature string, category string, category_index int")


def feature_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    prep = mdl.fit_preprocessing(_train_rows(spark, base_dir))
    return spark.createDataFrame(prep.slots(), "slot int, name string, kind string")


def class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    counts = mdl.class_counts(_train_rows(spark, base_dir))
    return spark.createDataFrame(mdl.class_weight_rows(counts),
                                 "model string, churn int, rows bigint, weight double")


# ------------------------------------------------------------- training --

@dataclass
class FittedModels:
    preprocessing: mdl.Preprocessing
    logistic: PipelineModel
    trees: PipelineModel
    counts: dict


def _model_input(df: DataFrame) -> DataFrame:
    return df.select("snapshot_id", "churn", *MODEL_INPUTS)


def _stored_input(train: DataFrame) -> DataFrame:
    """The rows to learn from, stored in one even share per core, as every fit reads them many times."""
    return materialize(_model_input(train).repartition(train.sparkSession.sparkContext.defaultParallelism, "snapshot_id"))


def fit_tree_candidates(train: DataFrame, candidates: Sequence[TreeParams]) -> list[PipelineModel]:
    """Boosted trees for each candidate's settings, on preprocessing learned once from ``train``."""
    train = _stored_input(train)
    return _fit_trees(train, mdl.fit_preprocessing(train), mdl.class_counts(train), candidates)


def _fit_trees(train: DataFrame, prep: mdl.Preprocessing, counts: dict,
               candidates: Sequence[TreeParams]) -> list[PipelineModel]:
    encode = PipelineModel(prep.stages())
    rows, thresholds = prepared(encode.transform(mdl.with_weights(train, counts, "boosted_trees")), "snapshot_id", "churn")
    models = [PipelineModel([*encode.stages, boost(rows, thresholds, params)]) for params in candidates]
    rows.unpersist()
    return models


def fit_trees(train: DataFrame, params: TreeParams = TreeParams()) -> PipelineModel:
    """Preprocessing and boosted trees alone, fitted as ``fit_models`` does."""
    return fit_tree_candidates(train, [params])[0]


def fit_models(train: DataFrame, params: TreeParams = TreeParams()) -> FittedModels:
    """Fit preprocessing, the balanced logistic baseline and the boosted
    trees on the train split (checkpointed first: both fits iterate)."""
    spark = train.sparkSession
    ensure_checkpoint_dir(spark)
    train = _stored_input(train)
    prep = mdl.fit_preprocessing(train)
    counts = mdl.class_counts(train)
    n = sum(counts.values())
    logistic = LogisticRegression(
        featuresCol="features", labelCol="churn", weightCol="weight", regParam=1.0 / max(n, 1),
        elasticNetParam=0.0, standardization=False, fitIntercept=True, maxIter=LOGISTIC_MAX_ITER,
        tol=1e-10)
    lr_input = mdl.with_weights(train, counts, "logistic").withColumn("churn", F.col("churn").cast("double"))
    # Both fits take many short passes over the rows; side by side they fill the cluster.
    with ThreadPoolExecutor(1) as pool:
        baseline = pool.submit(Pipeline(stages=prep.stages() + [logistic]).fit, lr_input)
        trees = _fit_trees(train, prep, counts, [params])[0]
        return FittedModels(prep, baseline.result(), trees, counts)


def probability(model: PipelineModel, df: DataFrame, out: str = "churn_probability",
                rounded: bool = True) -> DataFrame:
    """Apply a fitted pipeline and keep P(churn = 1) (rounded to 4 places)."""
    scored = model.transform(df)
    p = vector_to_array(F.col("probability"))[1]
    keep = [c for c in df.columns]
    return scored.select(*keep, (r4(p) if rounded else p).alias(out))


def model_scorer(model: PipelineModel) -> Scorer:
    """A scorer for the enrichment pipeline backed by a fitted model."""
    def score(df: DataFrame) -> DataFrame:
        return probability(model, df)
    return score


# ---------------------------------------------------------------- store --

def _fingerprint(spark: SparkSession, base_dir: str, params: TreeParams) -> str:
    """Identify the training input (file names, sizes and times) and settings."""
    stats = storage.file_stats(spark, table_path(base_dir, "account_snapshots"))
    key = json.dumps([stats, params.__dict__], default=str)
    return hashlib.sha1(key.encode()).hexdigest()[:16]


def _session() -> SparkSession:
    return SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()


def save_models(models: FittedModels, path: str) -> None:
    models.logistic.write().overwrite().save(os.path.join(path, "logistic"))
    models.trees.write().overwrite().save(os.path.join(path, "boosted_trees"))
    meta = {"slots": models.preprocessing.slots(), "counts": {str(k): v for k, v in models.counts.items()}}
    storage.write_text(_session(), os.path.join(path, "layout.json"), json.dumps(meta))


def load_models(path: str, spark: SparkSession | None = None) -> tuple[PipelineModel, PipelineModel, dict]:
    """Load both saved pipelines, in the given session or the active one; a
    folder without a model is an error."""
    spark = spark or _session()
    text = storage.read_text(spark, os.path.join(path, "layout.json"))
    if text is None:
        raise FileNotFoundError(f"no saved churn model at {path}")
    meta = json.loads(text)
    return (PipelineModel.read().session(spark).load(os.path.join(path, "logistic")),
            PipelineModel.read().session(spark).load(os.path.join(path, "boosted_trees")), meta)


def trained_model_dir(spark: SparkSession, base_dir: str, params: TreeParams = TreeParams()) -> str:
    """Train on ``base_dir`` once and keep the saved model under the shared
    checkpoint folder; later calls for the same input load it."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    path = os.path.join(root, "models", _fingerprint(spark, base_dir, params))
    if not storage.exists(spark, os.path.join(path, "layout.json")):
        train = _train_rows(spark, base_dir)
        save_models(fit_models(train, params), path)
    return path


def saved_trees(spark: SparkSession, base_dir: str) -> PipelineModel:
    return load_models(trained_model_dir(spark, base_dir))[1]


def registry_dir(spark: SparkSession, base_dir: str) -> str:
    """Where guarded retraining on ``base_dir`` records the promoted model."""
    root = checkpoint_root(spark).removeprefix("file:")
    return os.path.join(root, "model-registry", hashlib.sha1(base_dir.encode()).hexdigest()[:16])


def register_trained(spark: SparkSession, base_dir: str, path: str, registry: str | None = None) -> None:
    """Record the models saved at ``path`` as trained on all snapshots of ``base_dir``."""
    storage.write_text(spark, os.path.join(registry or registry_dir(spark, base_dir), "trained.json"),
                       json.dumps({"path": path}))


def active_model(spark: SparkSession, base_dir: str, registry: str | None = None) -> PipelineModel:
    """The boosted trees that guarded retraining promoted last, else those of
    the last full training run. Without either there is nothing to score with,
    which is an error."""
    registry = registry or registry_dir(spark, base_dir)
    for record in ("active.json", "trained.json"):
        if found := storage.read_text(spark, os.path.join(registry, record)):
            return load_models(json.loads(found)["path"], spark)[1]
    raise FileNotFoundError(f"no churn model is registered in {registry}; run train_and_score first")


# ------------------------------------------------------------- queries --

def train_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficients of the balanced logistic baseline, per matrix slot, plus
    the intercept as slot -1."""
    logistic, _, meta = load_models(trained_model_dir(spark, base_dir))
    lr = logistic.stages[-1]
    coefs = lr.coefficients.toArray().tolist()
    rows = [(-1, "intercept", float(lr.intercept))]
    rows += [(int(s), name, float(coefs[s])) for s, name, _ in meta["slots"]]
    return spark.createDataFrame(rows, "slot int, name string, coefficient double")


def train_boosted_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fitted ensemble, one row per tree: weight, nodes and depth."""
    gbt = saved_trees(spark, base_dir).stages[-1]
    rows = [(i, float(w), int(t.numNodes), int(t.depth))
            for i, (t, w) in enumerate(zip(gbt.trees, gbt.treeWeights))]
    return spark.createDataFrame(rows, "tree int, tree_weight double, num_nodes int, depth int")


def score_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current snapshot scored by the saved boosted-tree model."""
    rows = features_table(spark, base_dir).drop("churn_probability")
    return probability(saved_trees(spark, base_dir), rows).select("snapshot_id", "churn_probability")


def _eval_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return snap.valued(spark, base_dir, extra=["churn"]).where(
        F.col("churn").isNotNull() & F.col("churn_probability").isNotNull())


def classification_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion matrix and rates of the stand-in score at four cutoffs."""
    return mdl.confusion_metrics(_eval_rows(spark, base_dir), "churn_probability")


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    auc = mdl.exact_auc(_eval_rows(spark, base_dir), "churn_probability")
    return auc.select(round_even("roc_auc_raw", 4).alias("roc_auc"), "positives", "negatives")


def evaluate(models_path: str, test: DataFrame) -> DataFrame:
    """Hold-out metrics of both models at their cutoffs, with exact AUC."""
    logistic, trees, _ = load_models(models_path)
    out = None
    for name, model, threshold in (("logistic", logistic, BASELINE_THRESHOLD),
                                   ("boosted_trees", trees, DEFAULT_LABEL_THRESHOLD)):
        scored = probability(model, _model_input(test), "p", rounded=False)
        metrics = mdl.confusion_metrics(scored, "p", [threshold])
        auc = mdl.exact_auc(scored, "p").select(round_even("roc_auc_raw", 4).alias("roc_auc"))
        row = _attach_scalar(metrics, auc)
        row = row.select(F.lit(name).alias("model"), *row.columns)
        out = row if out is None else out.unionByName(row)
    return out


def _attach_scalar(metrics: DataFrame, auc: DataFrame) -> DataFrame:
    """Attach the one-row AUC result to the metrics row as a literal."""
    value = auc.first()["roc_auc"]
    return metrics.withColumn("roc_auc", F.lit(value).cast("double"))


def model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    path = trained_model_dir(spark, base_dir)
    test = labeled_split(features_table(spark, base_dir)).where(F.col("split") == "test")
    return evaluate(path, test)


def feature_importance(spark: SparkSession, base_dir: str, top: int = 20) -> DataFrame:
    _, trees, meta = load_models(trained_model_dir(spark, base_dir))
    importances = trees.stages[-1].featureImportances.toArray().tolist()
    names = {int(s): name for s, name, _ in meta["slots"]}
    rows = [(names[i], float(v)) for i, v in enumerate(importances) if i in names]
    df = spark.createDataFrame(rows, "feature string, importance_raw double")
    w = Window.orderBy(F.col("importance_raw").desc(), F.col("feature").asc())
    ranked = df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select(F.col("rank").cast("int"), "feature",
                         round_even("importance_raw", 5).alias("importance"))


def model_roundtrip(spark: SparkSession, base_dir: str, params: TreeParams = TreeParams()) -> DataFrame:
    """Fit the models and score all current rows with the trees in memory, then
    with the same model saved and loaded in a new session; both columns must agree."""
    models, path = fit_models(_train_rows(spark, base_dir), params), scratch_path(spark, "saved-models")
    save_models(models, path)
    rows = features_table(spark, base_dir).drop("churn_probability")
    before = probability(models.trees, rows, "churn_probability_saved").select(
        "snapshot_id", "churn_probability_saved")
    other = spark.newSession()
    _, reloaded, _ = load_models(path, other)
    rows_other = features_table(other, base_dir).drop("churn_probability")
    after = probability(reloaded, rows_other, "churn_probability_loaded").select(
        "snapshot_id", "churn_probability_loaded")
    return before.join(after, "snapshot_id")


def training_snapshots(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write the raw, feature, train and test tables of a training run and
    report rows and columns written (read back from storage)."""
    target = target_dir or scratch_path(spark, "training-snapshots")
    features = features_table(spark, base_dir, extra=["notes"])
    from ..schema import DERIVED_COLUMNS
    raw = features.select(*SNAPSHOT_COLUMNS)
    feats = features.select(*SNAPSHOT_COLUMNS, *DERIVED_COLUMNS)
    split = labeled_split(feats).select(*MODEL_INPUTS, "churn", "split")
    raw.write.mode("overwrite").parquet(os.path.join(target, "raw"))
    feats.write.mode("overwrite").parquet(os.path.join(target, "features"))
    split.write.mode("overwrite").partitionBy("split").parquet(os.path.join(target, "splits"))
    out = []
    for name, path, part in (("raw", "raw", None), ("features", "features", None),
                             ("train", "splits", "train"), ("test", "splits", "test")):
        df = spark.read.parquet(os.path.join(target, path))
        if part:
            df = df.where(F.col("split") == part).drop("split")
        out.append((name, df.count(), len(df.columns)))
    return spark.createDataFrame(out, "table_name string, rows bigint, columns_written int")


# ------------------------------------------------------------------ jobs --

def run_training(spark: SparkSession, base_dir: str, target_dir: str,
                 params: TreeParams = TreeParams(), features: DataFrame | None = None,
                 log_path: str | None = None) -> tuple[DataFrame, dict]:
    """End-to-end training run. Writes train/test snapshots, both models,
    hold-out metrics, feature importance, the scored table (partitioned by
    month), the segment summary and the baseline, and logs the run.
    Returns (artifact, rows) and the run's facts."""
    from .history import log_run
    from .monitoring import baseline
    from .portfolio import segment_measures
    features = features if features is not None else features_table(spark, base_dir)
    split = labeled_split(features)
    inputs = split.select("snapshot_id", *MODEL_INPUTS, "churn", "split")
    inputs.write.mode("overwrite").partitionBy("split").parquet(os.path.join(target_dir, "snapshots"))
    stored = spark.read.parquet(os.path.join(target_dir, "snapshots"))
    train, test = stored.where(F.col("split") == "train"), stored.where(F.col("split") == "test")
    models_path = os.path.join(target_dir, "model")
    save_models(fit_models(train, params), models_path)
    metrics = evaluate(models_path, test)
    metrics.write.mode("overwrite").parquet(os.path.join(target_dir, "metrics"))
    _, trees, meta = load_models(models_path)
    importances = trees.stages[-1].featureImportances.toArray().tolist()
    names = {int(s): n for s, n, _ in meta["slots"]}
    ranked = sorted(((names[i], v) for i, v in enumerate(importances)), key=lambda t: (-t[1], t[0]))[:20]
    spark.createDataFrame([(i + 1, n, round(v, 5)) for i, (n, v) in enumerate(ranked)],
                          "rank int, feature string, importance double") \
        .write.mode("overwrite").parquet(os.path.join(target_dir, "feature_importance"))
    base_rows = features.select(*dict.fromkeys([*SNAPSHOT_KEY_COLUMNS, *CUSTOMER_ROW_COLUMNS]))
    sizes = batch_sizes(base_rows, "snapshot_date")
    scored = score_and_enrich(base_rows, model_scorer(trees), "snapshot_date",
                              None if sizes is None else len(sizes), materialize=True,
                              large_batches=large_keys(sizes, LARGE_BATCH_ROWS))
    scored_back = saved(assign_clusters(scored, "snapshot_date"), os.path.join(target_dir, "scored"), "snapshot_date")
    segment_measures(scored_back, ["snapshot_date", "segment"]).write.mode("overwrite") \
        .parquet(os.path.join(target_dir, "segment_summary"))
    baseline(scored_back).write.mode("overwrite").parquet(os.path.join(target_dir, "baseline"))
    counts = {name: spark.read.parquet(os.path.join(target_dir, name)).count()
              for name in ("scored", "metrics", "feature_importance", "baseline", "segment_summary")}
    counts["train"], counts["test"] = train.count(), test.count()
    auc_row = {r["model"]: r for r in spark.read.parquet(os.path.join(target_dir, "metrics")).collect()}
    facts = {"roc_auc": auc_row["boosted_trees"]["roc_auc"], "training_rows": counts["train"] + counts["test"],
             "models_path": models_path}
    log_run(spark, log_path or os.path.join(target_dir, "model_runs"), "training",
            {k: v for k, v in auc_row["boosted_trees"].asDict().items()
             if isinstance(v, (int, float)) and not isinstance(v, bool)})
    order = ["scored", "train", "test", "metrics", "feature_importance", "baseline", "segment_summary"]
    return spark.createDataFrame([(a, int(counts[a])) for a in order], "artifact string, rows bigint"), facts


def train_and_score(spark: SparkSession, base_dir: str, target_dir: str | None = None,
                    params: TreeParams = TreeParams()) -> DataFrame:
    """Train both models on all snapshots, score every row, and register the
    trees for the scoring jobs."""
    artifacts, facts = run_training(spark, base_dir, target_dir or scratch_path(spark, "training-run"), params)
    register_trained(spark, base_dir, facts["models_path"])
    return artifacts


def training_window(features: DataFrame, as_of: dt.date, lookback_days: int) -> DataFrame:
    """Labeled rows of the last ``lookback_days`` up to and including ``as_of``."""
    start = as_of - dt.timedelta(days=lookback_days)
    return features.where((F.col("snapshot_date") > F.lit(start)) & (F.col("snapshot_date") <= F.lit(as_of))
                          & F.col("churn").isNotNull())


def retrain_guarded(spark: SparkSession, base_dir: str, as_of: str = "2026-03-01",
                    lookback_days: int = 90, guardrail: float = GUARDRAIL_AUC,
                    registry: str | None = None, params: TreeParams = TreeParams()) -> DataFrame:
    """Retrain on the labeled rows of a lookback window and promote the new
    model only if its hold-out ROC-AUC meets the guardrail. Scoring jobs use
    the promoted model from then on."""
    as_of_date = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    features = training_window(features_table(spark, base_dir), as_of_date, lookback_days)
    registry = registry or registry_dir(spark, base_dir)
    run_dir = os.path.join(registry, "runs", uuid.uuid4().hex[:12])
    _, facts = run_training(spark, base_dir, run_dir, params, features=features,
                            log_path=os.path.join(registry, "model_runs"))
    auc_raw = _unrounded_auc(facts["models_path"], spark.read.parquet(os.path.join(run_dir, "snapshots"))
                             .where(F.col("split") == "test"))
    promoted = auc_raw is not None and auc_raw >= guardrail
    active_file = os.path.join(registry, "active.json")
    text = storage.read_text(spark, active_file)
    active = json.loads(text).get("version") if text else None
    version = active
    if promoted:
        version = f"model-{uuid.uuid4().hex[:10]}"
        storage.write_text(spark, active_file, json.dumps(
            {"version": version, "path": facts["models_path"], "as_of": str(as_of_date)}))
    row = (as_of_date, lookback_days, float(guardrail), int(facts["training_rows"]),
           None if auc_raw is None else _round4(auc_raw), bool(promoted), version)
    schema = T.StructType([
        T.StructField("as_of", T.DateType()), T.StructField("lookback_days", T.IntegerType()),
        T.StructField("guardrail", T.DoubleType()), T.StructField("training_rows", T.LongType()),
        T.StructField("roc_auc", T.DoubleType()), T.StructField("promoted", T.BooleanType()),
        T.StructField("model_version", T.StringType())])
    return spark.createDataFrame([row], schema)


def _round4(x: float) -> float:
    """Half-to-even at 4 places, the rule used for every reported rate."""
    import math
    scaled = x * 10000.0
    r = math.floor(scaled + 0.5)
    if r - scaled == 0.5 and r % 2 == 1:
        r -= 1
    return r / 10000.0


def _unrounded_auc(models_path: str, test: DataFrame) -> float | None:
    _, trees, _ = load_models(models_path)
    scored = probability(trees, _model_input(test), "p", rounded=False)
    return mdl.exact_auc(scored, "p").first()["roc_auc_raw"]
