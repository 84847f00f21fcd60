"""Shared training utilities: train/test split, model persistence and test metrics."""

import json
import logging

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.predictions import LABELS
from tickloom.sources.folders import Folder

logger = logging.getLogger(__name__)

SEED = 20250110


def assign_split() -> Column:
    """Assign each row to the 'unlabelled', 'test' or 'train' split.

    A quarter of the URLs are held out by hash, so a URL never appears in both train and test.
    """
    is_holdout = F.md5("url").substr(1, 1).between("0", "3")
    is_labelled = F.col("analyst_label").isin(*LABELS)
    return (
        F.when(is_labelled & is_holdout, "test")
        .when(is_labelled, "train")
        .otherwise("unlabelled")
    )


def fit_and_reload(
    stages: list[Estimator | Transformer], train_df: DataFrame, output_dir: str
) -> PipelineModel:
    """Fit a pipeline of `stages`, save it to `output_dir`/model, and return the reloaded model."""
    Pipeline(stages=stages).fit(train_df).save(f"{output_dir}/model")
    return PipelineModel.load(f"{output_dir}/model")


def train_and_predict(
    stages: list[Estimator | Transformer],
    train_df: DataFrame,
    df: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Train on `analyst_label` in `train_df`, then add `predicted_label` and `probability` to `df`.

    Both columns are null if `train_df` is empty.
    """
    if train_df.isEmpty():
        null_columns = [
            "string(NULL) AS predicted_label",
            "double(NULL) AS probability",
        ]
        return df.selectExpr("*", *null_columns)
    indexer = StringIndexer(inputCol="analyst_label", outputCol="label")
    indexer_model, *scoring_stages = fit_and_reload(
        [indexer, *stages], train_df, output_dir
    ).stages
    return (
        PipelineModel(scoring_stages)
        .transform(df)
        .select(
            *df.columns,
            F.lit(indexer_model.labels)[F.col("prediction").cast("int")].alias(
                "predicted_label"
            ),
            F.array_max(vector_to_array(F.col("probability"))).alias("probability"),
        )
    )


def accuracy(prediction: Column) -> Column:
    """Return an aggregate for the fraction of rows where `prediction` equals `analyst_label`."""
    return F.avg((prediction == F.col("analyst_label")).cast("double"))


def report_test_metrics(
    scored_df: DataFrame, output_dir: str, **metrics: Column
) -> None:
    """Compute `metrics` on the 'test' split, log them, and save them alongside the model."""
    agg_exprs = [metric.alias(name) for name, metric in metrics.items()]
    metrics_df = scored_df.filter(F.col("split") == "test").agg(
        F.count("*").alias("test_rows"), *agg_exprs
    )
    report_json = json.dumps(metrics_df.first().asDict())
    Folder(scored_df.sparkSession, output_dir).create_text(
        "test_report.json", report_json
    )
    logger.info("Model in %s: %s", output_dir, report_json)
