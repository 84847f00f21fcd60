"""Streaming job that matches sentiment requests with classifier responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import utc_date
from tickloom.operators.pages import has_url
from tickloom.operators.predictions import (
    decode,
    collect_latest_answers,
    collect_ensemble,
    standardize_results,
)
from tickloom.operators.voting import with_verdict
from tickloom.session import materialize
from tickloom.sources import inputs, stores
from tickloom.streaming.batches import start

# Partition the state table by blocks of consecutive IDs, so recent requests span few partitions.
_BLOCK_BITS = 20
_BLOCK_FOLDERS = 1024


def stream_verdicts(
    spark: SparkSession,
    requests: str,
    answers: str,
    classifiers: str,
    verdicts: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Update each request's ensemble verdict as classifier responses arrive, in any order.

    A state table in the checkpoint directory stores the latest response per request and classifier,
    and buffers responses that arrive before their request. Changing the classifiers requires a new
    checkpoint.
    """
    ensemble = collect_ensemble(inputs.CLASSIFIERS.read(spark, classifiers))
    state_table = stores.ballots(spark, f"{checkpoint}/ballots")
    verdicts_table = stores.live_verdicts(spark, verdicts)
    block_col = F.pmod(
        F.hash(F.shiftright("request_id", _BLOCK_BITS)), F.lit(_BLOCK_FOLDERS)
    )
    merge_exprs = {
        "url": F.coalesce("url", "stored.url"),
        "day": F.coalesce("day", "stored.day"),
        "answers": F.zip_with(
            "answers", "stored.answers", lambda new, old: F.greatest(new, old)
        ),
    }

    def upsert_verdicts(batch_df: DataFrame, batch_id: int) -> None:
        latest_answers_df = collect_latest_answers(batch_df, ensemble, ["url", "day"])
        updates_df = materialize(latest_answers_df.withColumn("block", block_col))
        state_table.upsert(updates_df, combine=merge_exprs)
        affected_df = state_table.read(state_table.partitions_of(updates_df)).join(
            updates_df, "request_id", "left_semi"
        )
        matched_df = affected_df.dropna(subset="url").withColumn(
            "results", standardize_results(ensemble)
        )
        verdicts_table.upsert(with_verdict(matched_df))

    requests_df = inputs.ARTICLE_REQUESTS.stream(
        spark, requests, files_per_batch
    ).filter(has_url())
    responses_df = decode(
        inputs.MODEL_RESPONSES.stream(spark, answers, files_per_batch)
    )
    stream_df = requests_df.select(
        "request_id", "url", utc_date("requested_at").alias("day")
    ).unionByName(
        responses_df.withColumn("raw_response", F.lit(None).cast("string")),
        allowMissingColumns=True,
    )
    return start(stream_df, upsert_verdicts, checkpoint, interval)
