"""Monthly alerts from made-up orders and costs that arrive in several batches."""

from __future__ import annotations

from kerbside.plans.merges import merge_orders_with_costs
from kerbside.sources.versions import current_files
from kerbside.streaming.alerts import apply_alert_batch, current_alerts


def _batch(spark, *rows):
    return spark.createDataFrame(rows, "kind string, id string, order_id string, work_date string, "
                                 "planned_unplanned string, amount string, exported_at int").selectExpr(
        "kind", "id", "cast(work_date as date) as work_date", "planned_unplanned", "order_id",
        "cast(amount as decimal(18,2)) as amount_aud", "exported_at")


def test_alerts_follow_late_rows_and_a_stopped_batch(spark, tmp_path):
    state = str(tmp_path)

    def alerts():
        return [tuple(r) for r in current_alerts(spark, state).collect()]

    first = _batch(spark, ("cost", "C1", "A", None, None, "60", 1), ("order", "A", "A", "2025-01-09", "Unplanned", None, 1),
                   ("order", "B", "B", "2025-01-20", "Planned", None, 1), ("cost", "C2", "B", None, None, "40", 1))
    merge_orders_with_costs(spark, f"{state}/orders", first)  # stopped before anything was counted
    apply_alert_batch(spark, state, first)
    assert alerts() == [("2025-01", 60.0, "peak")]
    apply_alert_batch(spark, state, _batch(spark, ("cost", "C3", "B", None, None, "50", 2)))
    assert alerts() == [("2025-01", 40.0, "watch")]
    apply_alert_batch(spark, state, _batch(spark, ("order", "A", "A", "2025-01-09", "Planned", None, 3)))
    assert alerts() == []
    assert {r.version for r in current_files(spark, f"{state}/totals")} == {4}
