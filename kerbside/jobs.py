"""Runnable jobs: each takes a session and the folder holding the extracts.

Every job reads the raw extracts it needs from ``data_dir``, cleans them and
returns its result as a DataFrame; nothing is collected to the driver.  The
operator functions these call take DataFrames, so the same logic runs over
any source a user binds to the declared schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .operators import cleaning as C
from .operators import reports as RP
from .operators import rollups as RU
from .operators import rules as RL
from .operators import audits as AU
from .operators import lifetimes as LT
from .operators import outcomes as OC
from .operators import patterns as PT
from .operators import profiling as PF
from .operators import requests as RQ
from .operators import trends as TR
from .operators import statistics as ST
from .plans import dashboard as DB
from .plans import duplicates as DU
from .plans import forecast as FC
from .plans import loading as LD
from .plans import packages as PK
from .plans import program as PG
from .plans import record_versions as RV
from .plans import renewal as RN
from .session import work_dir
from .settings import DEFAULT
from .sources.extracts import extract_path, load_extracts, read_extract


def extracts(spark: SparkSession, data_dir: str):
    return load_extracts(spark, data_dir)


def clean(spark: SparkSession, data_dir: str) -> C.Clean:
    return C.clean_all(load_extracts(spark, data_dir))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return RQ.clean_requests(read_extract(spark, extract_path(spark, data_dir, "work_requests"), "work_requests"))


def base(spark: SparkSession, data_dir: str) -> DataFrame:
    return RU.asset_base(clean(spark, data_dir), DEFAULT)


# Cleaning ------------------------------------------------------------------


def clean_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_assets(extracts(spark, data_dir).asset_register)


def clean_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_sites(extracts(spark, data_dir).asset_sites)


def clean_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_inspections(extracts(spark, data_dir).inspections)


def clean_work_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_work_orders(extracts(spark, data_dir).work_orders)


def clean_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_costs(extracts(spark, data_dir).cost_ledger)


def cleaning_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.cleaning_row_counts(clean(spark, data_dir))


# Rollups -------------------------------------------------------------------


def latest_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    return RU.latest_condition(clean(spark, data_dir).inspections)


def cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return RU.cost_rollup(clean(spark, data_dir).costs)


def analyst_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return RU.analyst_cost_rollup(clean(spark, data_dir).costs)


def maintenance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return RU.maintenance_rollup(clean(spark, data_dir).work_orders)


def reactive_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return RU.reactive_rollup(clean(spark, data_dir))


def recent_reactive_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return RU.recent_reactive_rollup(clean(spark, data_dir), DEFAULT.recent_from)


def spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return RU.spend_rollup(clean(spark, data_dir))


def asset_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return RU.asset_lifecycle(clean(spark, data_dir).assets, DEFAULT.as_of)


def asset_base(spark: SparkSession, data_dir: str) -> DataFrame:
    return base(spark, data_dir)


def analyst_asset_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return RU.analyst_asset_table(clean(spark, data_dir), DEFAULT)


def monthly_work_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return RU.monthly_work_cost(clean(spark, data_dir))


# Reports -------------------------------------------------------------------


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.kpi_summary(base(spark, data_dir), DEFAULT)


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.portfolio_kpis(clean(spark, data_dir), DEFAULT)


def asset_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.asset_type_summary(base(spark, data_dir), DEFAULT)


def asset_type_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.asset_type_kpis(clean(spark, data_dir), DEFAULT)


def suburb_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.suburb_risk_summary(base(spark, data_dir), DEFAULT)


def suburb_flood_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.suburb_flood_risk(clean(spark, data_dir))


def monthly_maintenance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.monthly_maintenance_trend(clean(spark, data_dir))


def monthly_spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.monthly_spend_trend(clean(spark, data_dir))


def annual_condition_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.annual_condition_trend(clean(spark, data_dir), DEFAULT)


def priority_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.priority_score(base(spark, data_dir))


def renewal_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.renewal_recommendation(base(spark, data_dir), DEFAULT)


def renewal_priority_register(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.renewal_priority_register(base(spark, data_dir), DEFAULT)


# Business rules ------------------------------------------------------------


def fiscal_year_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return RL.fiscal_year_label(clean(spark, data_dir).costs, DEFAULT)


def condition_state_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return RL.condition_state_label(clean(spark, data_dir).inspections)


def risk_rating_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return RL.risk_rating_label(clean(spark, data_dir))


def flood_zone_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return RL.flood_zone_estimate(clean(spark, data_dir))


def asset_criticality_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    return RL.asset_criticality_rule(clean(spark, data_dir))


def modelled_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    return RL.modelled_condition(base(spark, data_dir), DEFAULT)


def maintenance_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    return RL.maintenance_outlook(base(spark, data_dir))


def work_cost_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return RL.work_cost_estimate(clean(spark, data_dir))


def post_work_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return RL.post_work_costs(clean(spark, data_dir), DEFAULT)


def renewal_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return RL.renewal_candidates(base(spark, data_dir))


def cost_estimate_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return RL.cost_estimate_variance(clean(spark, data_dir))


# Audits --------------------------------------------------------------------


def condition_state_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.condition_state_audit(clean(spark, data_dir))


def risk_rating_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.risk_rating_audit(clean(spark, data_dir))


def flood_zone_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.flood_zone_audit(clean(spark, data_dir))


def criticality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.criticality_audit(clean(spark, data_dir))


def fiscal_year_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.fiscal_year_audit(clean(spark, data_dir))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.key_violations(extracts(spark, data_dir))


def site_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.site_coverage_gaps(clean(spark, data_dir))


def cost_order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.cost_order_reconciliation(clean(spark, data_dir))


def extract_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.extract_arrival_lag(extracts(spark, data_dir))


# Trends and statistics -----------------------------------------------------


def fiscal_year_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.fiscal_year_spend(clean(spark, data_dir), DEFAULT)


def maintenance_spend_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.maintenance_spend_ratio(clean(spark, data_dir), DEFAULT)


def spend_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.spend_cube(base(spark, data_dir))


def annual_condition_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.annual_condition_snapshot(clean(spark, data_dir))


def asset_condition_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.asset_condition_history(clean(spark, data_dir))


def inspector_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.inspector_workload(clean(spark, data_dir))


def rolling_12m_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.rolling_12m_spend(clean(spark, data_dir))


def defect_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.defect_category_trend(clean(spark, data_dir))


def condition_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.condition_change(RP.annual_condition_trend(clean(spark, data_dir), DEFAULT))


def backlog_vs_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.backlog_vs_capital(RP.asset_type_summary(base(spark, data_dir), DEFAULT))


def reactive_share_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.reactive_share_alerts(RP.monthly_maintenance_trend(clean(spark, data_dir)))


def top_reactive_assets_by_suburb(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.top_reactive_assets_by_suburb(clean(spark, data_dir))


def inspection_overdue(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.inspection_overdue(clean(spark, data_dir), DEFAULT)


def condition_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.condition_forecast(clean(spark, data_dir))


def condition_deterioration_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.condition_deterioration_slope(clean(spark, data_dir))


def deterioration_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.deterioration_model_fit(clean(spark, data_dir))


def condition_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.condition_score_quantiles(clean(spark, data_dir))


def approx_distinct_assets_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.approx_distinct_assets_monthly(clean(spark, data_dir))


def repair_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.repair_cost_quantiles(clean(spark, data_dir))


# Plans ---------------------------------------------------------------------


def dashboard_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, write the six dashboard reports under the shared folder, return their row counts."""
    return DB.dashboard_build(spark, extracts(spark, data_dir), work_dir(spark, "dashboard"), DEFAULT)


def raw_extract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed load of the six extracts with quarantine, under the shared folder."""
    return LD.load_raw_extracts(spark, data_dir, work_dir(spark, "raw-load"))


def reactive_work_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.reactive_work_forecast(clean(spark, data_dir), DEFAULT)


def renewal_program_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return RN.renewal_program_schedule(spark, base(spark, data_dir), settings=DEFAULT)


def inspection_interval_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between inspections per asset type, to set inspection cycles."""
    return TR.inspection_interval_stats(clean(spark, data_dir))


# Outcomes of work ----------------------------------------------------------


def condition_after_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Condition before and after major work per asset type, to judge what the work achieves."""
    return OC.condition_after_work(clean(spark, data_dir))


def repeat_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defects that keep needing unplanned work, with its cost: candidates for renewal."""
    return OC.repeat_repairs(clean(spark, data_dir))


def asset_valuation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depreciation, written-down value and capital spend per fiscal year and asset type."""
    return OC.asset_valuation_report(clean(spark, data_dir))


def spend_by_record_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend by the status each asset had on the cost date, to find money spent on retired or disposed assets."""
    x = extracts(spark, data_dir)
    return RV.spend_by_record_version(C.clean_all(x), x.asset_register, DEFAULT)


# Planning ------------------------------------------------------------------


def renewal_work_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assets due for renewal that lie close together, bundled so that crews are booked once."""
    return PK.renewal_work_packages(clean(spark, data_dir), DEFAULT)


def condition_state_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected assets in each condition state until 2035, from the moves seen between inspections."""
    return LT.condition_state_forecast(clean(spark, data_dir))


def time_to_poor_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long assets stay out of poor condition, to time inspections and renewals."""
    return LT.time_to_poor_condition(clean(spark, data_dir), DEFAULT)


def extract_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and invalid values of every column of the raw extracts."""
    return PF.extract_quality_report(extracts(spark, data_dir))


def renewal_program_optimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """The renewals that remove the most priority within each program's budget."""
    return PG.renewal_program_optimum(base(spark, data_dir))


def register_duplicate_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assets that seem to be entered twice, so that value and backlog aren't counted double."""
    return DU.register_duplicate_assets(clean(spark, data_dir))


# Patterns ------------------------------------------------------------------


def spend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a department's spend departs from its seasonal level."""
    return PT.spend_anomalies(clean(spark, data_dir))


def defect_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defects that tend to follow one another on the same asset."""
    return PT.defect_sequences(clean(spark, data_dir))


def failure_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places where assets needing unplanned repairs cluster beyond chance."""
    return PT.failure_hotspots(clean(spark, data_dir), DEFAULT)


# Work requests -------------------------------------------------------------


def work_backlog_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and age of the work waiting at the portfolio date, from request to open order."""
    return RQ.work_backlog_age(clean(spark, data_dir), requests(spark, data_dir), DEFAULT)


def work_order_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from the request for work to its completion, per maintenance type and priority."""
    return RQ.work_order_turnaround(clean(spark, data_dir), requests(spark, data_dir))


# Budgets and audits --------------------------------------------------------


def renewal_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assets and money falling due for renewal in each year to 2035, to set the long-term budget."""
    return LT.renewal_demand_profile(clean(spark, data_dir), DEFAULT)


def year_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fiscal year's maintenance figures at its close and now, to show what late records changed."""
    x = extracts(spark, data_dir)
    return RV.year_close_restatement(x.work_orders, x.cost_ledger, settings=DEFAULT)
