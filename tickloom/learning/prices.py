"""Models trained on daily returns: volatility forecasting and symbol clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.learning.models import SEED, fit_and_reload, report_test_metrics
from tickloom.operators.market import MIN_RETURNS
from tickloom.operators.returns import symbol_date_window
from tickloom.session import materialize

HORIZON_DAYS = 5
TEST_DAYS = 45
# Absolute returns are modelled on a log scale, so stock splits and mistyped prices are not
# outliers. The offset keeps the logarithm finite when the return is zero.
_LOG_OFFSET = 0.01


def forecast_volatility(
    returns_df: DataFrame, output_dir: str, max_abs_return: float = 1.0
) -> DataFrame:
    """Forecast each symbol's mean absolute return over the next five days from its past returns.

    The last `TEST_DAYS` of `returns_df` are held out, and rows whose target window overlaps them
    are also excluded from training. Features and training labels are clipped at `max_abs_return`,
    since larger values come from mistyped prices; pass `math.inf` to disable clipping. The
    `actual` column is never clipped.
    """

    def clipped_log(value: Column) -> Column:
        return F.log(F.least(value, F.lit(max_abs_return)) + _LOG_OFFSET)

    returns_df = materialize(returns_df.select("symbol", "date", "daily_return"))
    cutoff = returns_df.agg(F.date_sub(F.max("date"), TEST_DAYS)).scalar()
    abs_return = F.abs("daily_return")
    lookback_windows = [
        symbol_date_window().rowsBetween(start, 0)
        for start in (-4, -19, Window.unboundedPreceding)
    ]
    split = F.when(F.col("date") > cutoff, "test").when(
        F.col("known_on") <= cutoff, "train"
    )
    features_df = materialize(
        returns_df.filter(F.col("daily_return").isNotNull())
        .select(
            "symbol",
            "date",
            F.row_number().over(symbol_date_window()).alias("history"),
            F.lead("date", HORIZON_DAYS).over(symbol_date_window()).alias("known_on"),
            F.avg(abs_return)
            .over(symbol_date_window().rowsBetween(1, HORIZON_DAYS))
            .alias("actual"),
            F.array(
                *[F.avg(clipped_log(abs_return)).over(w) for w in lookback_windows]
            ).alias("past_swings"),
        )
        .filter((F.col("history") >= MIN_RETURNS) & F.col("known_on").isNotNull())
        .select(
            "symbol",
            "date",
            split.otherwise("gap").alias("split"),
            "actual",
            "past_swings",
        )
    ).withColumn("features", array_to_vector(F.col("past_swings")))

    train_df = features_df.filter("split = 'train'").withColumn(
        "label", clipped_log(F.col("actual"))
    )
    train_mean = train_df.agg(F.avg("actual")).first()[0]
    if train_mean is None:
        scored_df = features_df.withColumn("forecast", F.lit(None).cast("double"))
    else:
        model = fit_and_reload(
            [LinearRegression(solver="normal", regParam=1e-4)], train_df, output_dir
        )
        forecast = F.greatest(F.exp("prediction") - _LOG_OFFSET, F.lit(0.0))
        scored_df = model.transform(features_df).withColumn("forecast", forecast)
    report_test_metrics(
        scored_df,
        output_dir,
        mean_absolute_error=F.avg(F.abs(F.col("forecast") - F.col("actual"))),
        training_mean_error=F.avg(F.abs(F.lit(train_mean) - F.col("actual"))),
    )
    return scored_df.select("symbol", "date", "split", "actual", "forecast")


def cluster_symbols(
    returns_df: DataFrame, output_dir: str, num_clusters: int = 5
) -> DataFrame:
    """Cluster symbols with k-means on their standardised mean return and volatility.

    The saved model contains the fitted scaler and the cluster centroids.
    """
    stats_df = materialize(
        returns_df.groupBy("symbol")
        .agg(
            F.count("daily_return").alias("returns"),
            F.avg("daily_return").alias("mean_return"),
            F.stddev_samp("daily_return").alias("volatility"),
        )
        .filter(F.col("returns") >= MIN_RETURNS)
    )
    output_columns = ["symbol", "mean_return", "volatility", "cluster"]
    if stats_df.isEmpty():
        return stats_df.withColumn("cluster", F.lit(0)).select(*output_columns)
    features_df = stats_df.withColumn(
        "point", array_to_vector(F.array("mean_return", "volatility"))
    )
    stages = [
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        KMeans(
            k=num_clusters, predictionCol="cluster", maxIter=50, tol=0.01, seed=SEED
        ),
    ]
    return (
        fit_and_reload(stages, features_df, output_dir)
        .transform(features_df)
        .select(*output_columns)
    )
