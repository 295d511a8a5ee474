"""The trained churn model's scores, explained input by input."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import r4
from ..operators.contributions import base_value, contributions, leaf_rows, read_leaves
from ..schema import CATEGORICAL_MODEL_INPUTS, MODEL_INPUTS
from ..session import scratch_path
from .training import features_table, labeled_split, load_models, trained_model_dir


def _input_of(slot: str, kind: str) -> int:
    """Position in ``MODEL_INPUTS`` of the column that a matrix slot encodes."""
    if kind == "categorical":
        slot = next(c for c in CATEGORICAL_MODEL_INPUTS if slot.startswith(f"{c}_"))
    return MODEL_INPUTS.index(slot)


def explain_scores(model: PipelineModel, slots: list, train: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with their ``churn_probability``, the model's mean log-odds over
    ``train`` (``base_value``), and ``contributions``: what each model input
    added to the row's own log-odds. ``slots`` is the saved matrix layout."""
    features = vector_to_array("features").alias("features")
    trees = model.stages[-1]
    leaves = read_leaves(trees)
    reached = leaf_rows(leaves, PipelineModel(model.stages[:-1]).transform(train).select(features))
    total = sum(reached) // max(1, trees.getNumTrees)
    groups = [_input_of(name, kind) for _, name, kind in slots]
    scored = model.transform(rows).select(*rows.columns, r4(vector_to_array("probability")[1]).alias("churn_probability"),
                                          features)
    names = F.array(*[F.lit(name) for name in MODEL_INPUTS])
    # A slot list may end before the last input: inputs without a category get no value from the trees.
    values = F.transform(names, lambda _, i: F.coalesce(F.get("values", i), F.lit(0.0)))
    return scored.withColumn("values", contributions(leaves, reached, groups)).select(
        *rows.columns, "churn_probability", F.lit(base_value(leaves, reached, total)).alias("base_value"),
        F.map_from_arrays(names, values).alias("contributions"))


def churn_contributions(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write what each input contributed to the score of every current snapshot, and read it back."""
    _, trees, meta = load_models(trained_model_dir(spark, base_dir), spark)
    features = features_table(spark, base_dir).drop("churn_probability")
    train = labeled_split(features).where("split = 'train'").select(*MODEL_INPUTS)
    explained = explain_scores(trees, meta["slots"], train, features.select(
        "snapshot_id", "customer_id", "snapshot_date", *MODEL_INPUTS)).drop(*MODEL_INPUTS)
    path = target_dir or scratch_path(spark, "churn-contributions")
    explained.write.parquet(path)
    return spark.read.parquet(path)
