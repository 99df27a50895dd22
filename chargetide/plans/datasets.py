"""Datasets shared between jobs, derived from an input directory."""

import logging
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from chargetide.columns import NETWORK_KEYS, SLOT_KEYS
from chargetide.frames import deal_out, empty
from chargetide.operators import advice, pricing, tuning, zones
from chargetide.operators.base import analytical_base
from chargetide.operators.calendar import build_tick_calendar
from chargetide.operators.readings import ZoneFeed
from chargetide.operators.sessions import clean_sessions
from chargetide.operators.utilization import LOAD_COLUMNS
from chargetide.settings import DEFAULTS, PARAMETERS, Settings
from chargetide.sources import schemas
from chargetide.sources.inputs import InputDir, Inputs, repartition_if_small
from chargetide.sources.storage import MissingInputError, materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Datasets:
    """Lazily evaluated datasets for one input directory. A job reads only the inputs and columns it uses."""

    spark: SparkSession
    input_dir: InputDir
    settings: Settings = DEFAULTS
    stored_base: DataFrame | None = None

    @property
    def inputs(self) -> Inputs:
        """Reader for the raw input tables."""
        return Inputs(self.spark, self.input_dir)

    def table(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return self.inputs.table(name)

    def optional_table(self, name: str) -> DataFrame:
        """Read an input table that only overrides defaults, returning an empty DataFrame if it is missing."""
        try:
            return self.table(name)
        except MissingInputError as error:
            log.warning("%s; going on with the defaults", error)
            return empty(self.spark, schemas.INPUTS[name])

    def reusing_base(self) -> "Datasets":
        """Return a copy with the base table materialized, for jobs that read it again after pricing."""
        unused_columns = set(LOAD_COLUMNS) - {"total_volume", "queue_length_proxy"}
        return replace(self, stored_base=materialize(self.base.drop(*unused_columns)))

    @cached_property
    def networks(self) -> DataFrame:
        """Per-network overrides for the time zone and initial parameters."""
        return self.optional_table("networks")

    @cached_property
    def sessions(self) -> DataFrame:
        """Cleaned charging sessions."""
        return clean_sessions(self.table("charging_sessions"))

    @cached_property
    def calendar(self) -> DataFrame:
        """The timestamp and slot of every known tick."""
        return build_tick_calendar(self.table("time_index"))

    @cached_property
    def feed(self) -> ZoneFeed:
        """Zone readings with their zone dimension table and calendar."""
        return self._feed(self.table("charging_zones"))

    @cached_property
    def timed_readings(self) -> DataFrame:
        """Current readings with their timestamp and rolling volume. Does not require the zone table."""
        return self._feed(empty(self.spark, schemas.INPUTS["charging_zones"])).timed()

    def _feed(self, zones_df: DataFrame) -> ZoneFeed:
        is_stored_by_zone = self.inputs.is_stored_by_zone("zone_readings")
        return ZoneFeed(
            self.table("zone_readings"),
            zones_df,
            self.calendar,
            stored_by_zone=is_stored_by_zone,
        )

    @cached_property
    def zone_hours(self) -> DataFrame:
        """Load metrics per zone and calendar hour."""
        return zones.aggregate_hourly_load_from_feed(self.feed)

    @cached_property
    def base(self) -> DataFrame:
        """The analytical base table, with one row per network and hour of the week."""
        if self.stored_base is not None:
            return self.stored_base
        return analytical_base(self.sessions, self.feed, settings=self.settings)

    @cached_property
    def outlooks(self) -> DataFrame:
        """The latest utilization outlook per accepted network and slot, with the network's initial parameters."""
        latest = pricing.get_latest_outlooks(self.table("utilization_outlooks")).select(
            *NETWORK_KEYS, *SLOT_KEYS, "u_pred"
        )
        return pricing.with_parameters(latest, self.networks, self.settings)

    @cached_property
    def steps(self) -> DataFrame:
        """Base rows that have an outlook, as numbered pricing steps with initial parameters."""
        predicted = deal_out(
            self.base.join(self.outlooks, [*NETWORK_KEYS, *SLOT_KEYS]), NETWORK_KEYS
        )
        return pricing.as_steps(predicted, settings=self.settings).select(
            *NETWORK_KEYS, *pricing.STEP_COLUMNS, *PARAMETERS
        )

    @cached_property
    def scored(self) -> DataFrame:
        """Steps priced and scored with the initial parameters held fixed."""
        return pricing.score_steps(
            pricing.with_price(self.steps, "u_pred", self.settings), self.settings
        )

    @cached_property
    def has_many_steps(self) -> bool:
        """Whether there are enough steps to justify lockstep tuning. Counts outlooks as a cheaper upper bound."""
        return tuning.should_use_lockstep(
            self.spark, self.table("utilization_outlooks").count()
        )

    @cached_property
    def outcomes(self) -> DataFrame:
        """Per-step outcomes of rule-based tuning, without advice."""
        return tuning.tune(
            self.steps, settings=self.settings, in_lockstep=self.has_many_steps
        )

    @cached_property
    def advice(self) -> DataFrame:
        """The first parseable adviser reply per network, step and kind."""
        return advice.extract_advice(
            repartition_if_small(self.optional_table("advice_replies"))
        )
