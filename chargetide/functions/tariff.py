"""Dynamic pricing expressions: price from utilization, and the resulting demand and revenue.

``tariff`` is any object with the attributes ``baseline_tariff``, ``price_floor``, ``price_cap``,
``discount_threshold`` and ``surge_threshold``: a :class:`Settings`, or a struct column when the
tariff varies by row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, greatest, least, lit, try_divide, when

from chargetide.functions.numeric import Number, clamp, clip, format_fixed_point
from chargetide.settings import Settings

Tariff = Settings | Column

TARIFF_FIELDS = (
    "baseline_tariff",
    "price_floor",
    "price_cap",
    "discount_threshold",
    "surge_threshold",
)

DISCOUNT, NEUTRAL, SURGE = REGIMES = ("discount", "neutral", "surge")

# Utilization thresholds for classifying chargers as underused or overloaded.
UNDERUSED_THRESHOLD = 0.3
OVERLOADED_THRESHOLD = 0.8

# Markup at the top of the neutral band.
NEUTRAL_MARKUP = 0.1

# Maximum fraction of demand that a price change can lose or gain, by regime.
MAX_SURGE_LOSS = 0.3
MAX_DISCOUNT_GAIN = 0.4
MAX_NEUTRAL_SHIFT = 0.25

# Fraction of demand retained at any price.
CAPTIVE_DEMAND = 0.01

# Fraction of the demand shift that is passed through to utilization.
UTILIZATION_PASS_THROUGH = 0.1

# Queues form above 50% utilization and grow by one vehicle per ten percentage points.
QUEUE_ONSET_UTILIZATION = 0.5
QUEUE_SLOPE = 10.0


def classify_utilization(utilization: Column, low: Number, high: Number) -> Column:
    """Classify utilization as surge above ``high``, discount below ``low``, or neutral in between (inclusive)."""
    return (
        when(utilization > high, SURGE)
        .when(utilization < low, DISCOUNT)
        .when(utilization.isNotNull(), NEUTRAL)
    )


def select_regime(utilization: Column, tariff: Tariff) -> Column:
    """Return the pricing regime for the given utilization, or null if utilization is null."""
    return classify_utilization(
        utilization, tariff.discount_threshold, tariff.surge_threshold
    )


def compute_price(
    regime: Column, utilization: Column, alpha: Number, beta: Number, tariff: Tariff
) -> Column:
    """Compute the price per kWh with the regime's formula, clamped to the tariff's floor and cap.

    The price is not monotonic in utilization: the neutral band ends 10% above the baseline tariff,
    and surge pricing restarts from the baseline.
    """
    baseline = tariff.baseline_tariff
    low = tariff.discount_threshold
    high = tariff.surge_threshold
    raw_price = (
        when(regime == SURGE, baseline * (1 + alpha * (utilization - high)))
        .when(regime == DISCOUNT, baseline - beta * (low - utilization))
        .otherwise(baseline * (1 + NEUTRAL_MARKUP * (utilization - low) / (high - low)))
    )
    return when(
        regime.isNotNull(), clamp(raw_price, tariff.price_floor, tariff.price_cap)
    )


def regime_intensities(
    regime: Column, utilization: Column, settings: Settings
) -> dict[str, Column]:
    """Return the normalized distance past the surge and discount thresholds; each is 0 outside its regime."""
    low = settings.discount_threshold
    high = settings.surge_threshold
    return {
        "surge_scalar": when(
            regime == SURGE, try_divide(utilization - high, lit(1 - high))
        ).otherwise(0.0),
        "discount_scalar": when(
            regime == DISCOUNT, (low - utilization) / low
        ).otherwise(0.0),
    }


def format_rationale(regime: Column, utilization: Column, settings: Settings) -> Column:
    """Format a one-line audit message explaining why the regime was selected."""
    utilization_pct = format_fixed_point(utilization * 100, 2, "%")
    low = lit(f"{settings.discount_threshold:.0%}")
    high = lit(f"{settings.surge_threshold:.0%}")
    return (
        when(
            regime == SURGE,
            format_string("Surge: u=%s > threshold=%s", utilization_pct, high),
        )
        .when(
            regime == DISCOUNT,
            format_string("Discount: u=%s < threshold=%s", utilization_pct, low),
        )
        .when(
            regime == NEUTRAL,
            format_string("Neutral: u=%s in [%s, %s]", utilization_pct, low, high),
        )
    )


def price_response(new_price: Column, elasticity: Number, tariff: Tariff) -> Column:
    """Return the uncapped relative change in demand when ``new_price`` replaces the baseline tariff."""
    return elasticity * (tariff.baseline_tariff - new_price) / tariff.baseline_tariff


def demand_shift(
    regime: Column, new_price: Column, elasticity: Number, tariff: Tariff
) -> Column:
    """Return :func:`price_response` capped at the maximum plausible shift for the regime."""
    shift = price_response(new_price, elasticity, tariff)
    return (
        when(regime == SURGE, greatest(shift, lit(-MAX_SURGE_LOSS)))
        .when(regime == DISCOUNT, least(shift, lit(MAX_DISCOUNT_GAIN)))
        .when(regime == NEUTRAL, clamp(shift, -MAX_NEUTRAL_SHIFT, MAX_NEUTRAL_SHIFT))
    )


def utilization_after(
    utilization: Column, new_price: Column, elasticity: Number, tariff: Tariff
) -> Column:
    """Scale utilization by the uncapped :func:`price_response` and clip the result to [0, 1]."""
    return clip(
        utilization * (1 + price_response(new_price, elasticity, tariff)), 0.0, 1.0
    )


def compute_revenue(
    unit_price: Number, volume: Column, settings: Settings, shift: Column | None = None
) -> Column:
    """Compute revenue for ``volume`` sessions of ``kwh_per_session`` each, after an optional demand shift."""
    base_revenue = unit_price * settings.kwh_per_session * volume
    return (
        base_revenue
        if shift is None
        else base_revenue * greatest(1 + shift, lit(CAPTIVE_DEMAND))
    )


def gain_pct(new_revenue: Column, baseline_revenue: Column) -> Column:
    """Return the percentage revenue gain, rounded to nine decimals so that rule comparisons are stable."""
    return F.round(100 * (try_divide(new_revenue, baseline_revenue) - 1), 9)


def queue_length(utilization: Column) -> Column:
    """Estimate the number of waiting vehicles, or return null if utilization is null."""
    return when(
        utilization.isNotNull(),
        greatest(QUEUE_SLOPE * (utilization - QUEUE_ONSET_UTILIZATION), lit(0.0)),
    )


def congestion_pct(queue: Column, baseline_queue: Column) -> Column:
    """Return the percentage increase over the baseline queue, capped at 100. The denominator is floored at 0.1."""
    return least(
        100 * (queue - baseline_queue) / greatest(baseline_queue, lit(0.1)), lit(100.0)
    )
