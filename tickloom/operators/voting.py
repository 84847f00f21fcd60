"""Ensemble voting. A ballot is a request with its `results`, one per classifier in voting order."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import round_to_four_places
from tickloom.functions.parsing import with_columns_evaluated_once
from tickloom.operators.predictions import Ensemble, confidence_band
from tickloom.session import materialize

NO_VERDICT = "unknown"
WEIGHT_SCALE = 1000


def is_vote(result: Column) -> Column:
    """Return whether a result counts as a vote: any success does, regardless of label or score."""
    return result["status"] == "success"


def with_verdict(ballots: DataFrame) -> DataFrame:
    """Add the plurality label, the mean score of its votes and that mean's confidence band.

    No quorum is required. Ties go to the label of the earliest classifier.
    """
    with_votes = with_columns_evaluated_once(
        ballots, _votes=F.filter("results", is_vote)
    )
    with_winners = with_columns_evaluated_once(
        with_votes, _winners=_select_winning_votes(F.col("_votes"), F.array_size)
    )
    # Sum in voting order so that floating-point rounding, and hence the band, is deterministic.
    mean_score = F.try_divide(
        _array_sum(F.col("_winners.score")), F.array_size("_winners")
    )
    return with_winners.withColumn("_mean", F.coalesce(mean_score, F.lit(0.0))).select(
        *ballots.columns,
        F.array_size("_votes").alias("votes"),
        F.coalesce(F.array_size("_winners"), F.lit(0)).alias("winner_votes"),
        F.coalesce(F.get("_winners.label", 0), F.lit(NO_VERDICT)).alias("final_label"),
        round_to_four_places(F.col("_mean")).alias("final_score"),
        confidence_band(F.col("_mean")).alias("final_confidence"),
    )


def tally_votes(verdicts: DataFrame) -> DataFrame:
    """Return the vote count, mean score and winner flag per request and voted label."""
    label_votes = F.col("camp")
    label = F.col("camp")[0]["label"]
    return verdicts.withColumn(
        "camp", F.explode(_group_votes_by_label(F.filter("results", is_vote)))
    ).select(
        "request_id",
        label.alias("label"),
        F.array_size(label_votes).alias("votes"),
        (_array_sum(label_votes["score"]) / F.array_size(label_votes)).alias(
            "mean_score"
        ),
        label_votes[0]["model_name"].alias("first_voter"),
        (label == F.col("final_label")).alias("is_winner"),
    )


def build_rescore_queue(verdicts: DataFrame) -> DataFrame:
    """Return verdicts with missing votes, and whether those votes together could flip the label."""
    winning_votes = F.filter(
        "results", lambda result: result["label"] == F.col("final_label")
    )

    def could_win(candidate: Column) -> Column:
        # A failed result as the candidate represents a label that has no votes yet.
        potential_votes = F.filter(
            "results", lambda r: ~is_vote(r) | r["label"].eqNullSafe(candidate["label"])
        )
        margin = F.array_size(potential_votes) - F.col("winner_votes")
        wins_tiebreak = (
            potential_votes[0]["model_ord"] < F.get(winning_votes, 0)["model_ord"]
        )
        label_differs = ~candidate["label"].eqNullSafe(F.col("final_label"))
        return label_differs & ((margin > 0) | ((margin == 0) & wins_tiebreak))

    return verdicts.filter(F.col("votes") < F.array_size("results")).select(
        "request_id",
        "url",
        "final_label",
        F.filter("results", lambda result: ~is_vote(result))["model_name"].alias(
            "failed_models"
        ),
        F.exists("results", could_win).alias("could_change"),
    )


def compute_weighted_vote(
    verdicts: DataFrame, ensemble: Ensemble, iterations: int = 10
) -> DataFrame:
    """Weight votes by score and classifier reliability, its rate of agreement with the outcome.

    Outcomes and weights are updated alternately. Each iteration is one aggregation that returns a
    few numbers per classifier, and the loop stops early once the weights converge.
    """

    def to_compact_vote(result: Column, index: Column) -> Column:
        scaled_score = F.rint(result["score"] * 1e4).alias("points")
        return F.struct(
            index.alias("place"), result["label"].alias("label"), scaled_score
        )

    votes = F.filter(
        F.transform("results", to_compact_vote), lambda vote: vote["label"].isNotNull()
    )
    ballots = materialize(
        verdicts.filter(F.col("votes") > 0).select(
            "request_id", "final_label", votes.alias("cast")
        )
    )
    weights = [WEIGHT_SCALE] * len(ensemble)
    for _ in range(iterations - 1):
        previous_weights = weights
        weights = _estimate_reliabilities(ballots, weights)
        if weights == previous_weights:
            break
    scorer = _make_weighted_scorer(weights)
    label = F.col("winners")[0]["label"]
    return _with_winning_votes(ballots, weights).select(
        "request_id",
        label.alias("weighted_label"),
        F.try_divide(scorer(F.col("winners")), scorer(F.col("cast"))).alias("support"),
        (label != F.col("final_label")).alias("differs"),
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _group_votes_by_label(votes: Column) -> Column:
    """Group votes by label, ordered by each label's first occurrence."""
    return F.transform(
        F.array_distinct(votes["label"]),
        lambda label: F.filter(votes, lambda vote: vote["label"] == label),
    )


def _select_winning_votes(votes: Column, scorer: Callable[[Column], Column]) -> Column:
    """Return the top-scoring label's votes, or null without votes. The earliest label wins ties."""
    scored_groups = F.transform(
        _group_votes_by_label(votes),
        lambda group, index: F.struct(scorer(group), -index, group.alias("camp")),
    )
    return F.array_max(scored_groups)["camp"]


def _make_weighted_scorer(weights: Sequence[int]) -> Callable[[Column], Column]:
    weight_array = F.lit(list(weights)).cast("array<double>")
    return lambda votes: _array_sum(
        F.transform(votes, lambda v: weight_array[v["place"]] * v["points"])
    )


def _with_winning_votes(ballots: DataFrame, weights: Sequence[int]) -> DataFrame:
    return with_columns_evaluated_once(
        ballots,
        winners=_select_winning_votes(F.col("cast"), _make_weighted_scorer(weights)),
    )


def _estimate_reliabilities(ballots: DataFrame, weights: Sequence[int]) -> list[int]:
    """Return each classifier's Laplace-smoothed agreement rate with the winner, in thousandths."""

    def count_by_classifier(votes_col: str) -> Column:
        indices = range(len(weights))
        return F.array(
            *[F.count_if(F.array_contains(f"{votes_col}.place", i)) for i in indices]
        )

    agreement_counts, vote_counts = (
        _with_winning_votes(ballots, weights)
        .agg(count_by_classifier("winners"), count_by_classifier("cast"))
        .first()
    )
    return [
        WEIGHT_SCALE * (a + 1) // (v + 2)
        for a, v in zip(agreement_counts, vote_counts, strict=True)
    ]
