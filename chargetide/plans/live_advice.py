"""The main pricing pipeline with a live adviser, such as a hosted LLM, in the loop.

An adviser is any picklable callable that maps a prompt to a reply. It runs on the executors and
is responsible for its own credentials, rate limiting and model selection.
"""

import logging
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    current_timestamp,
    lit,
    pandas_udf,
    struct,
    to_json,
    xxhash64,
)

from chargetide.columns import NETWORK_KEYS
from chargetide.frames import deal_out
from chargetide.functions.monitor import TREND_STEPS
from chargetide.operators import advice, tuning
from chargetide.plans.base import analytical_base
from chargetide.plans.datasets import Datasets
from chargetide.plans.main_run import forecast_steps
from chargetide.settings import DEFAULTS, PARAMETERS, Settings
from chargetide.sources import schemas
from chargetide.sources.inputs import InputDir
from chargetide.sources.storage import Folder, materialize

Adviser = Callable[[str], str]

MAX_ATTEMPTS = 3
REPLY_LOG = "advice_replies"


def live_advised_tariffs(
    spark: SparkSession,
    input_dir: InputDir,
    adviser: Adviser,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Price the held-out slots, querying an adviser for each step's regime, parameter deltas and rationale.

    Regimes do not depend on the parameters, so they are requested in one batch. Parameter deltas do, so
    they are requested one step at a time across all networks. Replies are logged before use, so a restart
    with the same output directory does not repeat logged requests. Steps without a valid reply fall back
    to the rule-based logic.
    """
    output = Folder(spark, output_dir)
    analytical_base(spark, input_dir, output.root, settings)
    steps = forecast_steps(output, Datasets(spark, input_dir).networks, settings)
    steps = materialize(tuning.limit_steps(steps, settings))

    def tune_with_advice(df: DataFrame) -> DataFrame:
        reader = spark.read.schema(schemas.INPUTS["advice_replies"])
        replies = reader.parquet(
            *(
                output.path(f"{REPLY_LOG}/{name}")
                for name in output.finished(f"{REPLY_LOG}/*")
            )
        )
        advised_steps = advice.with_advice(
            df, advice.extract_advice(replies), settings=settings
        )
        return tuning.tune(advised_steps, settings=settings)

    _query_adviser(
        steps.withColumn("question", _build_regime_prompt(settings)),
        advice.REGIME_KIND,
        "regimes",
        adviser,
        output,
    )
    last_step = steps.agg(F.max("step")).first()[0] or 0
    for step in range(TREND_STEPS - 1, last_step + 1):
        tuned_steps = tune_with_advice(steps.where(col("step") <= step)).withColumn(
            "question", _build_delta_prompt()
        )
        _query_adviser(
            tuned_steps.where(col("step") == step),
            advice.DELTA_KIND,
            f"deltas_{step}",
            adviser,
            output,
        )

    outcomes = advice.with_audit_columns(tune_with_advice(steps), settings)
    return output.write_parquet(
        outcomes.select(*schemas.OUTCOMES.names, *advice.AUDIT_COLUMNS), "live_outcomes"
    )


def _query_adviser(
    prompts: DataFrame, kind: str, batch_name: str, adviser: Adviser, output: Folder
) -> None:
    """Send each prompt to the adviser and log the reply, retrying prompts whose reply cannot be parsed."""

    def call_adviser(prompt: str) -> str | None:
        try:
            return adviser(prompt)
        except Exception:
            logging.getLogger(__name__).exception(
                "The adviser failed; this counts as an unreadable reply"
            )
            return None

    @pandas_udf("string")
    def call_adviser_udf(batch: pd.Series) -> pd.Series:
        return batch.map(call_adviser)

    pending = materialize(
        prompts.select(*NETWORK_KEYS, "step", lit(kind).alias("kind"), "question")
    )
    for attempt in range(1, MAX_ATTEMPTS + 1):
        table_name = f"{REPLY_LOG}/{batch_name}_attempt_{attempt}"
        if not output.finished(table_name):
            replies = deal_out(pending, (*NETWORK_KEYS, "step")).withColumns(
                {
                    "reply_id": xxhash64(*NETWORK_KEYS, "step", "kind", lit(attempt)),
                    "attempt": lit(attempt),
                    "reply": call_adviser_udf.asNondeterministic()("question"),
                    "received_at": current_timestamp(),
                }
            )
            output.write_parquet(replies, table_name)
        unparseable = advice.find_unparseable_replies(
            output.spark.read.parquet(output.path(table_name))
        )
        pending = pending.join(unparseable, [*NETWORK_KEYS, "step"], "left_semi")
        if pending.isEmpty():
            return


def _build_regime_prompt(settings: Settings) -> Column:
    forecast_json = to_json(
        struct(
            "hour_of_day", "day_of_week", col("u_pred").alias("utilization"), "q_pred"
        )
    )
    instructions = (
        "Pick the tariff regime for one hour at a charging network. Our rule discounts below a utilization of "
        f"{settings.discount_threshold} and surges above {settings.surge_threshold}. Answer with one JSON object "
        'holding "regime" (surge, neutral or discount) and "rationale" (one sentence). Forecast, Monday being day 0: '
    )
    return concat(lit(instructions), forecast_json)


def _build_delta_prompt() -> Column:
    trend_window = (
        Window.partitionBy(*NETWORK_KEYS)
        .orderBy("step")
        .rowsBetween(1 - TREND_STEPS, 0)
    )
    recent_results = collect_list(
        struct("step", "regime", "u_pred", "u_actual", "revenue_gain_pct")
    ).over(trend_window)
    limits = ", ".join(
        f'"delta_{name}" (at most {limit} either way)'
        for name, limit in advice.DELTA_LIMITS.items()
    )
    instructions = (
        "A charging tariff has a demand elasticity epsilon, a surge slope alpha and a discount slope beta. Say how "
        f'they should move. Answer with one JSON object holding {limits} and "reflection" (one sentence). '
        "Current values and latest results: "
    )
    return concat(
        lit(instructions), to_json(struct(*PARAMETERS, recent_results.alias("recent")))
    )
