"""Business rules as column expressions.

Each rule is a pure expression over columns, so it runs inside whole-stage
generated code on the executors.  Lookups are written as ``CASE`` chains over
literal values; a label outside a lookup gives NULL rather than a guess.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import round_half_away

# Condition state bands by score, from the best band down (score at least ...).
CONDITION_BANDS = [(4.5, "Excellent"), (3.5, "Good"), (2.5, "Fair"), (1.5, "Poor")]
CONDITION_FLOOR_STATE = "Critical"

# Risk index additions for asset criticality and site flood zone.
RISK_CRITICALITY_BOOST = {"Medium": 0.0, "High": 0.35, "Critical": 0.65}
RISK_FLOOD_BOOST = {"Low": 0.0, "Moderate": 0.2, "High": 0.45}
# Risk rating bands by index, from the worst band down (index at least ...).
RISK_BANDS = [(4.0, "Critical"), (2.9, "High"), (1.8, "Moderate")]
RISK_FLOOR_RATING = "Low"

# Flood exposure: extra exposure for asset types that sit in flow paths, and
# the zone bands (exposure at least ...).
FLOOD_EXPOSED_TYPES = ["Bridge", "Drainage Line"]
FLOOD_TYPE_EXTRA = 0.12
FLOOD_BANDS = [(0.68, "High"), (0.38, "Moderate")]
FLOOD_FLOOR_ZONE = "Low"

# Criticality rule: always-critical types, and types that are high in a
# priority growth area.
CRITICAL_TYPES = ["Bridge", "Community Building"]
PRIORITY_AREA_HIGH_TYPES = ["Road Segment", "Drainage Line"]

# Modelled condition: new-asset score, wear over a full life, and penalties.
MODEL_NEW_SCORE = 5.1
MODEL_LIFE_WEAR = 3.8
MODEL_TYPE_PENALTY = {
    "Road Segment": 0.30,
    "Footpath": 0.20,
    "Drainage Line": 0.28,
    "Bridge": 0.35,
    "Park Facility": 0.16,
    "Community Building": 0.22,
}
MODEL_FLOOD_PENALTY = {"Low": 0.0, "Moderate": 0.25, "High": 0.55}
MODEL_CRITICALITY_PENALTY = {"Medium": 0.0, "High": 0.12, "Critical": 0.18}

# Maintenance outlook: base workload rate per asset type.
WORKLOAD_TYPE_RATE = {
    "Road Segment": 1.30,
    "Footpath": 0.95,
    "Drainage Line": 1.15,
    "Bridge": 1.45,
    "Park Facility": 0.85,
    "Community Building": 1.10,
}

# Work cost estimate: material multiplier per maintenance type.
WORK_MATERIAL_MULTIPLIER = {
    "Preventive Maintenance": 0.55,
    "Routine Servicing": 0.40,
    "Reactive Repair": 1.00,
    "Defect Rectification": 0.95,
    "Emergency Repair": 1.65,
    "Minor Renewal": 2.25,
}
WORK_CONTRACTOR_TYPES = ["Bridge", "Community Building"]
WORK_CONTRACTOR_HOURS = 16
WORK_RATE_CONTRACTOR = 155
WORK_RATE_IN_HOUSE = 110
WORK_MATERIAL_BASE = 1450
# Asset-type uplift on the whole estimate; Drainage Line only for heavy work.
WORK_UPLIFT = {"Bridge": 1.55, "Community Building": 1.35}
WORK_DRAINAGE_UPLIFT = 1.25
WORK_DRAINAGE_HEAVY_TYPES = ["Emergency Repair", "Minor Renewal"]

# Ledger posting of work costs.
CAPITAL_WORK_TYPES = ["Minor Renewal", "Emergency Repair"]

# Renewal priority points.
PRIORITY_CONDITION_WEIGHT = 24
PRIORITY_CRITICALITY_POINTS = {"Critical": 18, "High": 11}
PRIORITY_CRITICALITY_OTHER = 6
PRIORITY_FLOOD_POINTS = {"High": 12, "Moderate": 6}
PRIORITY_FLOOD_OTHER = 1
PRIORITY_AGED_POINTS = 18
PRIORITY_AGE_DIVISOR = 8
PRIORITY_BURDEN_WEIGHT = 140

# Renewal recommendations, in the order the rules are tried.
REC_IMMEDIATE = "Immediate renewal or major intervention"
REC_PRIORITISE = "Prioritise in next capital works program"
REC_REVIEW = "Review maintenance strategy and scope renewal"
REC_MONITOR = "Monitor through annual inspection cycle"

# Renewal candidates: likelihood rules and cost-estimate shares of value.
RENEWAL_CERTAIN_BELOW = 2.2
RENEWAL_CRITICAL_BELOW = 2.6
RENEWAL_CRITICAL_LIKELIHOOD = 0.55
RENEWAL_ESTIMATE_SHARES = {"low": 0.22, "mid": 0.40, "high": 0.58}

# Maintenance outlook: reactive probability model and clamp.
REACTIVE_BASE = 0.22
REACTIVE_SLOPE = 0.18
REACTIVE_PIVOT = 3.0
REACTIVE_MIN, REACTIVE_MAX = 0.18, 0.78
WORKLOAD_PIVOT = 3.4
WORKLOAD_SLOPE = 0.55


def c(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def lookup(key, table: dict, default=None) -> Column:
    """``CASE key WHEN k THEN v ... ELSE default END`` over a literal table."""
    key = c(key)
    expr = None
    for k, v in table.items():
        expr = F.when(key == F.lit(k), F.lit(v)) if expr is None else expr.when(key == F.lit(k), F.lit(v))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def banded(value, bands, floor_label) -> Column:
    """First band whose lower bound ``value`` reaches; NULL in, NULL out."""
    value = c(value)
    expr = None
    for bound, label in bands:
        cond = value >= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(value.isNotNull(), expr.otherwise(F.lit(floor_label)))


def fiscal_year(date_col, start_month: int = 7) -> Column:
    """``FY`` plus the year in which the July-to-June year containing the date ends."""
    d = c(date_col)
    year = F.year(d) + F.when(F.month(d) >= start_month, 1).otherwise(0)
    return F.when(d.isNotNull(), F.concat(F.lit("FY"), year.cast("string")))


def condition_state(score) -> Column:
    """Condition state band of a score; out-of-range scores fall in the end bands."""
    return banded(c(score).cast("double"), CONDITION_BANDS, CONDITION_FLOOR_STATE)


def risk_index(score, criticality, flood_zone) -> Column:
    """(5 - score) + criticality boost + flood boost, in doubles, in that order."""
    crit = lookup(criticality, RISK_CRITICALITY_BOOST)
    flood = lookup(flood_zone, RISK_FLOOD_BOOST)
    return (F.lit(5.0) - c(score).cast("double")) + crit + flood


def risk_rating(index) -> Column:
    return banded(index, RISK_BANDS, RISK_FLOOR_RATING)


def flood_exposure(flood_bias, asset_type) -> Column:
    extra = F.when(c(asset_type).isin(FLOOD_EXPOSED_TYPES), F.lit(FLOOD_TYPE_EXTRA)).otherwise(F.lit(0.0))
    return c(flood_bias) + extra


def flood_zone(exposure) -> Column:
    return banded(exposure, FLOOD_BANDS, FLOOD_FLOOR_ZONE)


def criticality_rule(asset_type, in_priority_area) -> Column:
    t = c(asset_type)
    return (
        F.when(t.isin(CRITICAL_TYPES), F.lit("Critical"))
        .when(t.isin(PRIORITY_AREA_HIGH_TYPES) & F.coalesce(c(in_priority_area), F.lit(False)), F.lit("High"))
        .otherwise(F.lit("Medium"))
    )


def modelled_score(age_years, life_years, asset_type, flood_zone_col, criticality) -> Column:
    """Expected score from wear and penalties, rounded to 0.1 and clamped to [1, 5].

    NULL when an input is NULL, the life is 0 or a label is outside the lookups.
    """
    life = c(life_years).cast("double")
    raw = (
        F.lit(MODEL_NEW_SCORE)
        - F.lit(MODEL_LIFE_WEAR) * c(age_years) / F.when(life != 0, life)
        - lookup(asset_type, MODEL_TYPE_PENALTY)
        - lookup(flood_zone_col, MODEL_FLOOD_PENALTY)
        - lookup(criticality, MODEL_CRITICALITY_PENALTY)
    )
    rounded = round_half_away(raw, 1)
    return F.when(rounded.isNotNull(), F.least(F.greatest(rounded, F.lit(1.0)), F.lit(5.0)))


def workload_factor(asset_type, score) -> Column:
    s = c(score).cast("double")
    wear = F.greatest(F.lit(0.0), (F.lit(WORKLOAD_PIVOT) - s) * F.lit(WORKLOAD_SLOPE))
    return F.when(s.isNotNull(), lookup(asset_type, WORKLOAD_TYPE_RATE) + wear)


def reactive_probability(score) -> Column:
    s = c(score).cast("double")
    p = F.lit(REACTIVE_BASE) + (F.lit(REACTIVE_PIVOT) - s) * F.lit(REACTIVE_SLOPE)
    return F.when(s.isNotNull(), F.least(F.greatest(p, F.lit(REACTIVE_MIN)), F.lit(REACTIVE_MAX)))


def priority_points(score, criticality, flood_zone_col, life_consumed_pct, recent_reactive, replacement_value) -> Column:
    """Unrounded renewal priority: five terms summed in doubles, in order."""
    value = c(replacement_value).cast("double")
    life = c(life_consumed_pct)
    condition = (F.lit(5.0) - c(score).cast("double")) * F.lit(PRIORITY_CONDITION_WEIGHT)
    crit = lookup(criticality, PRIORITY_CRITICALITY_POINTS, PRIORITY_CRITICALITY_OTHER)
    flood = lookup(flood_zone_col, PRIORITY_FLOOD_POINTS, PRIORITY_FLOOD_OTHER)
    age = F.when(life > 100, F.lit(PRIORITY_AGED_POINTS)).otherwise(life / F.lit(PRIORITY_AGE_DIVISOR))
    burden = c(recent_reactive).cast("double") / F.when(value != 0, value) * F.lit(PRIORITY_BURDEN_WEIGHT)
    return condition + crit.cast("double") + flood.cast("double") + age + burden


def recommendation(score, recent_reactive, immediate_below, poor_below, review_spend) -> Column:
    s = c(score)
    return (
        F.when(s < F.lit(immediate_below), F.lit(REC_IMMEDIATE))
        .when(s < F.lit(poor_below), F.lit(REC_PRIORITISE))
        .when(c(recent_reactive) > F.lit(review_spend), F.lit(REC_REVIEW))
        .otherwise(F.lit(REC_MONITOR))
    )
