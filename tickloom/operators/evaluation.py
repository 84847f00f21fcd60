"""Model evaluation: inter-model agreement, drift, and accuracy against analyst labels."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import utc_date
from tickloom.operators.pages import has_url
from tickloom.operators.predictions import (
    LABELS,
    NO_RESPONSE,
    Ensemble,
    explode_results,
)
from tickloom.operators.voting import NO_VERDICT, is_vote


def compute_agreement(predictions: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Compute agreement and Cohen's kappa per classifier pair, over requests that both labelled."""
    pair_cols = ["model_a", "model_b"]
    index_pairs = list(combinations(range(len(ensemble)), 2))

    def explode_model_pairs(labels: Column) -> Column:
        rows = [
            F.struct(
                F.lit(ensemble[a].name), F.lit(ensemble[b].name), labels[a], labels[b]
            )
            for a, b in index_pairs
        ]
        schema = "array<struct<model_a: string, model_b: string, label_a: string, label_b: string>>"
        return F.inline(F.array(*rows).cast(schema))

    # A zero-count placeholder row keeps every model pair in the result even if the input is empty.
    placeholder = predictions.sparkSession.sql(
        "SELECT cast(NULL AS array<string>) AS labels, 0L AS n"
    )
    label_combinations = predictions.groupBy(
        F.col("results.label").alias("labels")
    ).agg(F.count("*").alias("n"))
    label_counts = (
        label_combinations.unionByName(placeholder)
        .select(explode_model_pairs(F.col("labels")), "n")
        .withColumn("n", F.expr("if(label_a IS NULL OR label_b IS NULL, 0, n)"))
        .selectExpr(
            *pair_cols,
            "stack(2, label_a, n, 0L, if(label_a = label_b, n, 0), label_b, 0L, n, 0L)"
            " AS (label, by_a, by_b, by_both)",
        )
        .groupBy(*pair_cols, "label")
        .agg(*[F.sum(name).alias(name) for name in ("by_a", "by_b", "by_both")])
    )
    return (
        label_counts.groupBy(*pair_cols)
        .agg(
            F.sum("by_a").alias("both_answered"),
            F.sum("by_both").alias("agreed"),
            F.expr("try_divide(sum(by_both), sum(by_a)) AS agreement"),
            F.expr(
                "try_divide(sum(double(by_a) * by_b), double(sum(by_a)) * sum(by_b)) AS chance"
            ),
        )
        .withColumn("kappa", F.expr("try_divide(agreement - chance, 1 - chance)"))
        .drop("chance")
    )


def compute_drift(predictions: DataFrame) -> DataFrame:
    """Compute weekly failure counts, label counts and label distribution shift per classifier."""
    label = F.col("label")
    succeeded = F.col("status") == "success"
    week_start = F.trunc(utc_date("requested_at"), "week").alias("week_start")
    weekly_stats = (
        explode_results(predictions, week_start)
        .filter(~F.col("error").eqNullSafe(NO_RESPONSE))
        .groupBy("model_name", "week_start")
        .agg(
            F.count("*").alias("answers"),
            F.count_if(~succeeded).alias("failed"),
            *[F.count_if(label == name).alias(name) for name in LABELS],
            F.count_if(~label.isin(*LABELS)).alias("unmapped"),
            F.avg("score").alias("mean_score"),
        )
    )
    model_window = Window.partitionBy("model_name").orderBy("week_start")
    shares = [
        F.expr(f"try_divide({name}, answers - failed)")
        for name in (*LABELS, "unmapped")
    ]
    total_variation = (
        sum(F.abs(share - F.lag(share).over(model_window)) for share in shares) / 2
    )
    is_consecutive_week = (
        F.date_diff("week_start", F.lag("week_start").over(model_window)) == 7
    )
    return weekly_stats.withColumn(
        "label_shift", F.when(is_consecutive_week, total_variation)
    )


def compute_calibration(verdicts: DataFrame) -> DataFrame:
    """Compute accuracy against analyst labels by confidence band, per model and for the ensemble."""
    model_predictions = F.transform(
        F.filter("results", is_vote),
        lambda vote: F.struct(
            F.concat(F.lit("model:"), vote["model_name"]).alias("predictor"),
            *[vote[name].alias(name) for name in ("label", "score", "confidence")],
        ),
    )
    ensemble_prediction = F.expr(
        "struct('ensemble' AS predictor, final_label AS label, final_score AS score,"
        " final_confidence AS confidence)"
    )
    n_correct = F.count_if(F.col("label") == F.col("analyst_label"))
    return (
        verdicts.filter(F.col("analyst_label").isin(*LABELS) & (F.col("votes") > 0))
        .select(
            "analyst_label",
            F.inline(F.concat(model_predictions, F.array(ensemble_prediction))),
        )
        .groupBy("predictor", "confidence")
        .agg(
            F.count("*").alias("predictions"),
            n_correct.alias("correct"),
            (n_correct / F.count("*")).alias("accuracy"),
            F.avg("score").alias("mean_score"),
        )
    )


def compare_llm_to_ensemble(verdicts: DataFrame, llm_labels: DataFrame) -> DataFrame:
    """Cross-tabulate ensemble and LLM labels, counting how often each matches the analyst label."""
    return (
        verdicts.filter(has_url())
        .join(llm_labels, "request_id", "left")
        .withColumn("llm_label", F.coalesce("label", F.lit(NO_VERDICT)))
        .withColumnRenamed("final_label", "ensemble_label")
        .groupBy("ensemble_label", "llm_label")
        .agg(
            F.count("*").alias("requests"),
            F.count("analyst_label").alias("labelled"),
            F.expr("count_if(analyst_label = ensemble_label) AS ensemble_right"),
            F.expr("count_if(analyst_label = llm_label) AS llm_right"),
            F.avg("confidence").alias("mean_llm_confidence"),
        )
    )
