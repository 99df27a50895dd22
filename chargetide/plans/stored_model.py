"""Jobs that train the demand model once and reuse it to price other operators' weeks."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chargetide.frames import empty
from chargetide.models import demand
from chargetide.operators import pricing
from chargetide.plans import outputs
from chargetide.plans.base import rebuild_base_from_files
from chargetide.plans.datasets import Datasets
from chargetide.settings import DEFAULTS, Settings
from chargetide.sources import schemas
from chargetide.sources.inputs import InputDir
from chargetide.sources.storage import Folder, materialize

log = logging.getLogger(__name__)


def price_from_stored_model(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train and save the demand model on networks with table inputs, then price those that deliver raw files."""
    output = Folder(spark, output_dir)
    try:
        train_demand_model(spark, input_dir, output.root, settings)
    except demand.NoTrainingDataError as error:
        log.warning("%s; nothing is priced", error)
        return output.write_csv(empty(spark, schemas.TARIFFS), outputs.TARIFFS)
    return price_delivered_files(spark, input_dir, output.root, settings)


def train_demand_model(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train the demand model on every slot of the base table, and save it with its feature list."""
    base = materialize(Datasets(spark, input_dir, settings).base)
    return demand.DemandModel(settings).fit(base).save(_model_folder(spark, output_dir))


def price_delivered_files(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str,
    settings: Settings = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Forecast and price every slot of the delivered files with a saved model, without retraining it.

    ``model_dir`` is the output folder of ``train_demand_model`` and defaults to ``output_dir``.
    """
    model = demand.DemandModel.load(_model_folder(spark, model_dir or output_dir))
    output = Folder(spark, output_dir)
    networks = Datasets(spark, input_dir).networks
    predictions = model.predict(
        rebuild_base_from_files(spark, input_dir, output.root, settings)
    )
    slots = materialize(pricing.with_parameters(predictions, networks, settings))
    outputs.report_rejected_networks(output, networks, settings)
    output.write_csv(
        model.error_report(slots, demand.NEW_NETWORK_BOUND), outputs.FORECAST_ERROR
    )

    actual_columns = {
        "u_actual": col(demand.TARGET),
        "demand_volume": pricing.demand_volume(slots, settings),
    }
    priced_df = pricing.with_revenue(
        pricing.with_price(slots.withColumns(actual_columns), "u_pred", settings),
        settings,
    )
    return output.write_csv(priced_df.select(*schemas.TARIFFS.names), outputs.TARIFFS)


def _model_folder(spark: SparkSession, output_dir: str) -> Folder:
    return Folder(spark, Folder(spark, output_dir).path(outputs.DEMAND_MODEL))
