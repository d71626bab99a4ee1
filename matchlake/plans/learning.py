"""Machine learning plans. Each run saves a new version of its model, with its evaluation, in ``model_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from matchlake.models import action_value, forecast, pass_completion, styles, xg
from matchlake.runtime import new_scratch_dir
from matchlake.sources.inputs import Inputs
from matchlake.sources.store import Store


def _store(spark: SparkSession, model_dir: str | None) -> Store:
    return Store(spark, model_dir or new_scratch_dir(spark, "model"))


def xg_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train a model without the provider's xG and predict the goal probability of every shot with a location."""
    return xg.xg_model(Inputs(spark, data_dir).shots, _store(spark, model_dir))


def pass_completion_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train a model and predict the completion probability of every pass with a location."""
    data = Inputs(spark, data_dir)
    return pass_completion.pass_completion_model(
        data.passes, data.events, _store(spark, model_dir)
    )


def match_result_forecast(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    from_date: str = "2023-07-01",
) -> DataFrame:
    """Train on matches before ``from_date`` and predict result probabilities for matches on or after it."""
    data = Inputs(spark, data_dir)
    store = _store(spark, model_dir)
    return forecast.match_result_forecast(
        data.matches, data.shots, store, date.fromisoformat(from_date)
    )


def action_value_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Rank players by how much their actions change the next-goal probabilities."""
    data = Inputs(spark, data_dir)
    return action_value.action_value_model(
        data.events, data.shots, data.passes, _store(spark, model_dir)
    )


def player_style_clusters(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Cluster regular players into six playing styles."""
    return styles.player_style_clusters(
        Inputs(spark, data_dir).events, _store(spark, model_dir)
    )


def similar_players(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Find each regular player's nearest neighbors by playing style."""
    return styles.similar_players(Inputs(spark, data_dir).events, count)
