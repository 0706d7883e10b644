"""How condition develops: moves between states, time until an asset turns poor, and renewals falling due."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rules as R
from ..functions.numeric import money
from ..functions.tables import stored
from ..settings import DEFAULT, Settings
from .cleaning import Clean
from .trends import condition_forecast

STATES = [label for _, label in R.CONDITION_BANDS] + [R.CONDITION_FLOOR_STATE]


def yearly_states(clean: Clean) -> DataFrame:
    """``asset_id, asset_type, year, state``: by the lowest score on the asset's last scored day of each year."""
    scored = clean.inspections.where("inspection_date is not null and condition_score is not null")
    last = F.max(F.struct("inspection_date", (-F.col("condition_score")).alias("minus")))
    return scored.groupBy("asset_id", F.year("inspection_date").alias("year")).agg(last.alias("last")).join(
        clean.assets.select("asset_id", "asset_type"), "asset_id").select(
        "asset_id", "asset_type", "year", R.condition_state(-F.col("last.minus")).alias("state"))


def state_moves(states: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """``asset_type, from_state, to_state, moves, chance`` of one year, over moves that start in the given years."""
    following = F.lead(F.struct("year", "state")).over(Window.partitionBy("asset_id").orderBy("year"))
    moves = states.withColumn("next", following).where(
        (F.col("next.year") == F.col("year") + 1) & F.col("year").between(first_year, last_year))
    counted = moves.groupBy("asset_type", F.col("state").alias("from_state"), F.col("next.state").alias("to_state")).agg(
        F.count("*").alias("moves"))
    leaving = F.sum("moves").over(Window.partitionBy("asset_type", "from_state"))
    return counted.withColumn("chance", F.col("moves") / leaving)


def condition_state_forecast(clean: Clean, first_year: int = 2019, start_year: int = 2025,
                             last_year: int = 2035) -> DataFrame:
    """Expected assets of each type in each condition state, for every year from ``start_year`` on.

    The yearly chances of moving from state to state, estimated from the years
    before ``start_year`` and written as a table, are applied year after year.
    A state that no asset was seen to leave or stay in keeps its assets.
    """
    states = stored(yearly_states(clean), "yearly-states")
    moves = stored(state_moves(states, first_year, start_year - 1), "state-moves")

    def chance(a: str, b: str) -> Column:
        found = F.max(F.when((F.col("from_state") == a) & (F.col("to_state") == b), F.col("chance")))
        seen = F.coalesce(F.max(F.col("from_state") == a), F.lit(False))
        return F.coalesce(found, F.when(seen, 0.0).otherwise(float(a == b)))

    chances = moves.groupBy("asset_type").agg(F.array(*[F.array(*[chance(a, b) for b in STATES]) for a in STATES]).alias("m"))
    latest = states.where(F.col("year") <= start_year).groupBy("asset_id", "asset_type").agg(
        F.max_by("state", "year").alias("state"))
    start = latest.groupBy("asset_type").agg(
        F.array(*[F.count_if(F.col("state") == s).cast("double") for s in STATES]).alias("mix"))

    kept = F.array(*[F.array(*[F.lit(float(a == b)) for b in STATES]) for a in STATES])
    numbers = F.sequence(F.lit(0), F.lit(len(STATES) - 1))

    def next_year(mix: Column) -> Column:
        return F.transform(numbers, lambda b: F.aggregate(
            numbers, F.lit(0.0), lambda total, a: total + F.get(mix, a) * F.get(F.get(F.col("m"), a), b)))

    years = F.aggregate(F.sequence(F.lit(start_year + 1), F.lit(last_year)), F.array("mix"),
                        lambda mixes, _: F.concat(mixes, F.array(next_year(F.element_at(mixes, -1)))))
    return (start.join(chances, "asset_type", "left").withColumn("m", F.coalesce("m", kept))
            .select("asset_type", F.posexplode(years).alias("after", "mix"))
            .select("asset_type", (F.col("after") + start_year).cast("int").alias("forecast_year"),
                    F.posexplode("mix").alias("place", "expected_assets"))
            .select("asset_type", "forecast_year", F.get(F.array(*map(F.lit, STATES)), "place").alias("condition_state"),
                    "expected_assets"))


def followed_assets(clean: Clean, settings: Settings = DEFAULT) -> DataFrame:
    """``asset_id, asset_type, start_state, days, turned``: how long each asset was seen out of poor condition.

    An asset is followed from its first scored day, unless it is poor then,
    until it turns poor (``turned``) or until its last scored day.
    """
    scored = clean.inspections.where("inspection_date is not null and condition_score between 1 and 5")
    day, score, poor = F.col("inspection_date"), F.col("condition_score"), F.lit(settings.poor_below)
    seen = scored.groupBy("asset_id").agg(
        F.min(F.struct(day, score)).alias("first"), F.min(F.when(score < poor, day)).alias("poor_day"), F.max(day).alias("last_day"))
    return seen.where(F.col("first.condition_score") >= poor).join(
        clean.assets.select("asset_id", "asset_type"), "asset_id").select(
        "asset_id", "asset_type", R.condition_state(F.col("first.condition_score")).alias("start_state"),
        F.datediff(F.coalesce("poor_day", "last_day"), "first.inspection_date").alias("days"),
        F.col("poor_day").isNotNull().alias("turned"))


def time_to_poor_condition(clean: Clean, settings: Settings = DEFAULT, years: int = 7) -> DataFrame:
    """Share of assets not yet poor one to ``years`` years after their first inspection, per type and first state.

    The Kaplan-Meier estimate: assets that were last seen in fair condition or
    better count for as long as they were followed.
    """
    by_day = followed_assets(clean, settings).groupBy("asset_type", "start_state", "days").agg(
        F.count("*").alias("gone"), F.count_if("turned").alias("turned"))
    # One entry for each distinct number of days, so a life table stays small.
    tables = by_day.groupBy("asset_type", "start_state").agg(
        F.sum("gone").alias("assets"), F.array_sort(F.collect_list(F.struct("days", "gone", "turned"))).alias("steps"))
    start = F.struct(F.col("assets").alias("left"), F.lit(0).cast("long").alias("poor"), F.lit(1.0).alias("share"))

    def step(at: Column, day: Column) -> Column:
        return F.struct((at["left"] - day["gone"]).alias("left"), (at["poor"] + day["turned"]).alias("poor"),
                        (at["share"] * (1 - day["turned"] / at["left"])).alias("share"))

    within = F.filter("steps", lambda day: day["days"] <= 365 * F.col("years"))
    return tables.withColumn("years", F.explode(F.sequence(F.lit(1), F.lit(years)))).withColumn(
        "end", F.aggregate(within, start, step)).select(
        "asset_type", "start_state", "years", "assets", F.col("end.poor").alias("turned_poor"),
        F.col("end.share").alias("share_not_poor"))


def renewal_demand_profile(clean: Clean, settings: Settings = DEFAULT, first_year: int = 2026, last_year: int = 2035) -> DataFrame:
    """Active assets and money falling due for renewal in each year, per asset type.

    An asset falls due in the first year whose forecast condition is poor.  It
    costs the middle estimate of the renewal rules.
    """
    share = F.lit(str(R.RENEWAL_ESTIMATE_SHARES["mid"])).cast("decimal(4,2)")
    active = clean.assets.where("status = 'Active'").select(
        "asset_id", "asset_type", F.coalesce(F.round(F.col("replacement_value_aud") * share, 2), F.lit(0)).alias("cost"))
    due = condition_forecast(clean, first_year, last_year).where(
        F.col("forecast_score") < F.lit(settings.poor_below).cast("double")).groupBy("asset_id").agg(
        F.year(F.min("year_end")).alias("due"))
    year = F.explode(F.sequence(F.lit(first_year), F.lit(last_year)))
    totals = active.join(due, "asset_id", "left").groupBy("asset_type", "due").agg(F.count("*").alias("n"), F.sum("cost").alias("cost"))
    # A type has one row for each year at most, so its ten years are put together from few rows.
    return totals.withColumn("due_year", year).groupBy("asset_type", "due_year").agg(
        F.coalesce(F.sum(F.when(F.col("due") == F.col("due_year"), F.col("n"))), F.lit(0)).alias("due_assets"),
        money(F.coalesce(F.sum(F.when(F.col("due") == F.col("due_year"), F.col("cost"))), F.lit(0))).alias("due_cost_aud"))
