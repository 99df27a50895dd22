"""Parse and validate free-text replies from the LLM adviser so that they are safe to act on."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    get,
    instr,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    size,
    struct,
    substr,
    substring_index,
    when,
)

from chargetide.columns import NETWORK_KEYS, Keys
from chargetide.frames import evaluated_once
from chargetide.functions import strict_json as json
from chargetide.functions.arrays import let
from chargetide.functions.checks import all_of
from chargetide.functions.monitor import is_update_due
from chargetide.functions.numeric import clamp
from chargetide.functions.tariff import (
    DISCOUNT,
    NEUTRAL,
    REGIMES,
    SURGE,
    regime_intensities,
    format_rationale,
    select_regime,
)
from chargetide.settings import DEFAULTS, Settings

REGIME_KIND = "regime"
DELTA_KIND = "delta"

# The rule-based regime, the advised regime, and whether the confidence gate allowed the adviser to decide.
GATE_COLUMNS = ("rule_regime", "advised_regime", "gate_open")

# Whether a step had usable advice for its regime and for its parameter update.
ADVICE_STATUS_COLUMNS = ("fallback_used", "update_advised")

# Columns required for auditing, in addition to the regime and the price.
AUDIT_COLUMNS = (
    *GATE_COLUMNS,
    "decided_by",
    "adviser_overruled",
    "surge_scalar",
    "discount_scalar",
    *ADVICE_STATUS_COLUMNS,
    "rationale",
    "reflection",
)

# Maximum absolute change to each parameter per advised update.
DELTA_LIMITS = {"epsilon": 0.05, "alpha": 0.1, "beta": 0.1}

# An advised regime is applied only if the prediction's distance from the rule's threshold exceeds
# this fraction of max(threshold, 1 - threshold).
MIN_CONFIDENCE = 0.15


def _with_advice_json(replies: DataFrame) -> DataFrame:
    """Add ``advice_json`` from a reply's first ``json`` code fence, else its first code fence, else its full text."""
    reply = col("reply")

    def extract_code_block(fence: str) -> Column:
        return substring_index(
            substr(reply, instr(reply, fence) + len(fence)), "```", 1
        )

    code_block = when(reply.contains("```json"), extract_code_block("```json")).when(
        reply.contains("```"), extract_code_block("```")
    )
    candidate = regexp_extract(code_block.otherwise(reply), r"(?s)\A[^{]*+(\{.*\})", 1)
    json_col = col("advice_json")
    valid_json = when(json.parse_document(json_col).isNotNull(), json_col)
    return evaluated_once(
        replies.withColumn("advice_json", candidate).withColumn(
            "advice_json", valid_json
        ),
        "advice_json",
    )


def extract_advice(replies: DataFrame, keys: Keys = NETWORK_KEYS) -> DataFrame:
    """Return the reply count and the first parseable reply per series, step and kind."""
    first_valid = F.min(
        when(isnotnull("advice_json"), struct("attempt", "reply_id", "advice_json"))
    )
    return (
        _with_advice_json(replies)
        .groupBy(*keys, "step", "kind")
        .agg(count_distinct("reply_id").alias("replies"), first_valid.alias("first"))
        .select(
            *keys,
            "step",
            "kind",
            "replies",
            "first.reply_id",
            "first.attempt",
            "first.advice_json",
        )
    )


def find_unparseable_replies(
    replies: DataFrame, keys: Keys = NETWORK_KEYS
) -> DataFrame:
    """Return the distinct replies that contain no strictly valid JSON object."""
    unparseable_df = _with_advice_json(replies).filter(isnull("advice_json"))
    return unparseable_df.select(
        "reply_id", *keys, "step", "kind", "attempt"
    ).distinct()


def _parse_json_fields(extracted_df: DataFrame, kind: str) -> DataFrame:
    members = json.get_members(json.parse_document(col("advice_json")))
    return evaluated_once(
        extracted_df.filter(col("kind") == kind).withColumn("members", members),
        "members",
    )


def parse_regime_advice(
    extracted_df: DataFrame, keys: Keys = NETWORK_KEYS
) -> DataFrame:
    """Parse each step's advised regime and rationale. The regime is neutral if absent, ``invalid`` if not an exact match."""
    members = col("members")
    label = json.as_text(json.get_member(members, "regime"))
    is_missing = ~json.has_member(members, "regime")
    advised = (
        when(is_missing, NEUTRAL).when(label.isin(*REGIMES), label).otherwise("invalid")
    )
    rationale = json.as_text(json.get_member(members, "rationale"))
    parsed_df = _parse_json_fields(extracted_df, REGIME_KIND).filter(
        members.isNotNull()
    )
    return parsed_df.select(
        *keys, "step", advised.alias("advised_regime"), rationale.alias("rationale")
    )


def gate_regimes(
    steps: DataFrame,
    advice: DataFrame,
    keys: Keys = NETWORK_KEYS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Choose each step's ``regime``: from :func:`parse_regime_advice` when far from the thresholds, else rule-based.

    ``fallback_used`` flags steps whose advice was missing, or was invalid while the gate was open.
    """
    rule_regime = col("rule_regime")
    advised = col("advised_regime")
    is_open = col("gate_open")
    is_valid = advised.isin(*REGIMES)
    return (
        steps.join(advice, [*keys, "step"], "left")
        .withColumn("rule_regime", select_regime(col("u_pred"), settings))
        .withColumn(
            "gate_open", _far_from_threshold(rule_regime, col("u_pred"), settings)
        )
        .withColumn("regime", when(is_open & is_valid, advised).otherwise(rule_regime))
        .withColumn("fallback_used", advised.isNull() | (is_open & ~is_valid))
    )


def _far_from_threshold(
    rule_regime: Column, prediction: Column, settings: Settings
) -> Column:
    def is_outside_margin(threshold: float) -> Column:
        margin = MIN_CONFIDENCE * max(threshold, 1 - threshold)
        return ~prediction.between(
            round(threshold - margin, 12), round(threshold + margin, 12)
        )

    low = settings.discount_threshold
    high = settings.surge_threshold
    return (
        when(rule_regime == SURGE, is_outside_margin(high))
        .when(rule_regime == DISCOUNT, is_outside_margin(low))
        .otherwise(is_outside_margin((low + high) / 2))
    )


def parse_delta_advice(extracted_df: DataFrame, keys: Keys = NETWORK_KEYS) -> DataFrame:
    """Parse each step's advised parameter deltas and clamp them to their limits. One invalid value rejects all three."""
    members = col("members")
    raw_deltas = {
        name: let(json.get_member(members, f"delta_{name}"), _parse_delta)
        for name in DELTA_LIMITS
    }
    is_accepted = all_of(map(isnotnull, ["members", *DELTA_LIMITS]))
    clamped_deltas = (
        when(is_accepted, clamp(col(name), -limit, limit)).alias(f"delta_{name}")
        for name, limit in DELTA_LIMITS.items()
    )
    reflection = json.as_text(json.get_member(members, "reflection"))
    deltas_df = _parse_json_fields(extracted_df, DELTA_KIND).withColumns(raw_deltas)
    return deltas_df.select(
        *keys,
        "step",
        is_accepted.alias("accepted"),
        *clamped_deltas,
        reflection.alias("reflection"),
    )


def _parse_delta(value: Column) -> Column:
    """Coerce a number, numeric string or boolean, bare or first in an array. Nulls, objects and empty arrays become 0."""

    def parse_scalar(item: Column) -> Column:
        return (
            when(item == "true", 1.0)
            .when(item == "false", 0.0)
            .otherwise(json.as_number(item))
        )

    def parse_first_item(items: Column) -> Column:
        return when(size(items) == 0, 0.0).otherwise(parse_scalar(get(items, 0)))

    return (
        when(value.isNull() | json.is_object(value), 0.0)
        .when(json.is_array(value), let(json.items(value), parse_first_item))
        .otherwise(parse_scalar(value))
    )


def get_accepted_deltas(
    extracted_df: DataFrame, keys: Keys = NETWORK_KEYS
) -> DataFrame:
    """Return each step's ``advice`` struct for the tuning loop, or null where the reply was rejected."""
    deltas = struct(*(col(f"delta_{name}").alias(name) for name in DELTA_LIMITS))
    advice = when(col("accepted"), deltas)
    return parse_delta_advice(extracted_df, keys).select(
        *keys, "step", advice.alias("advice"), "reflection"
    )


def with_advice(
    steps: DataFrame,
    extracted_df: DataFrame,
    keys: Keys = NETWORK_KEYS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Add ``regime`` and ``advice`` for the tuning loop, plus the columns required by :func:`with_audit_columns`."""
    rationale = when(col("regime") == col("advised_regime"), col("rationale"))
    return (
        gate_regimes(steps, parse_regime_advice(extracted_df, keys), keys, settings)
        .select(
            *steps.columns,
            *GATE_COLUMNS,
            "regime",
            "fallback_used",
            rationale.alias("rationale"),
        )
        .join(get_accepted_deltas(extracted_df, keys), [*keys, "step"], "left")
        .withColumn(
            "update_advised", when(is_update_due(col("step")), isnotnull("advice"))
        )
        .withColumn("reflection", when(col("update_advised"), col("reflection")))
    )


def with_audit_columns(outcomes: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the remaining :data:`AUDIT_COLUMNS` to advised outcomes.

    The adviser decides only if its regime is valid and the gate is open. It is overruled if the gate is closed
    and the rule selects a different regime. ``rationale`` comes from whichever matches the final regime, preferring
    the adviser over the rule. An intensity is negative if the prediction misses the advised regime's threshold.
    """
    regime = col("regime")
    prediction = col("u_pred")
    advised = col("advised_regime")
    is_valid = coalesce(advised.isin(*REGIMES), lit(False))
    rule_rationale = when(
        regime == col("rule_regime"), format_rationale(regime, prediction, settings)
    )
    return outcomes.withColumns(
        {
            "decided_by": when(is_valid & col("gate_open"), "adviser").otherwise(
                "rule"
            ),
            "adviser_overruled": is_valid & (advised != regime),
            **regime_intensities(regime, prediction, settings),
            "rationale": coalesce("rationale", rule_rationale),
        }
    )
