"""Access to an input directory and the derived DataFrames that many queries share."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.markup import CONTAINER_SELECTORS
from tickloom.jobs.sentiment import read_texts
from tickloom.operators import companies, feeds, history, predictions, voting
from tickloom.sources import inputs
from tickloom.sources.inputs import InputSpec


@dataclass(frozen=True)
class DataFolder:
    """A directory with a `<name>.parquet` file or subdirectory for each input."""

    spark: SparkSession
    path: str

    def locate(self, *specs: InputSpec) -> list[str]:
        """Return the paths of the given inputs."""
        return [spec.path_in(self.path) for spec in specs]

    def read(self, spec: InputSpec) -> DataFrame:
        """Read one input."""
        return spec.read(self.spark, spec.path_in(self.path))

    def read_to_parse(self, spec: InputSpec) -> DataFrame:
        """Read one input, partitioned so that parsing uses all cores even if the input is small."""
        return inputs.ensure_parallelism(self.read(spec))

    @cached_property
    def keywords(self) -> DataFrame:
        """The keyword dictionary used for tagging."""
        return self.read(inputs.COMPANY_KEYWORDS)

    @cached_property
    def panel(self) -> predictions.Ensemble:
        """The classifier ensemble, in voting order."""
        return predictions.collect_ensemble(self.read(inputs.CLASSIFIERS))

    def daily_prices(self) -> DataFrame:
        """Return one price per symbol and date."""
        return history.daily_prices(self.read_to_parse(inputs.HISTORY_RESPONSES))

    def feed_items(self) -> DataFrame:
        """Return the items parsed from all landed feed responses."""
        return feeds.feed_items(self.read_to_parse(inputs.FEED_RESPONSES))

    def articles(self) -> DataFrame:
        """Return the articles in the news registry."""
        return self.read_to_parse(inputs.NEWS_REGISTRY)

    def page_texts(
        self,
        containers: Sequence[str] = CONTAINER_SELECTORS,
        close_paragraphs: bool = False,
    ) -> DataFrame:
        """Return the main text of every downloaded page."""
        pages_path = inputs.PAGE_RESPONSES.path_in(self.path)
        return read_texts(self.spark, pages_path, containers, close_paragraphs)

    def ballots(self) -> DataFrame:
        """Return each distinct request with its classifier results."""
        model_responses = self.read_to_parse(inputs.MODEL_RESPONSES)
        return predictions.with_results(
            self.read(inputs.ARTICLE_REQUESTS), model_responses, self.panel
        )

    def verdicts(self) -> DataFrame:
        """Return the ballots with their plurality vote outcome."""
        return voting.with_verdict(self.ballots())

    def daily_sentiment(self) -> DataFrame:
        """Return the daily net news sentiment per ticker."""
        return companies.daily_sentiment(self.verdicts(), self.keywords)
