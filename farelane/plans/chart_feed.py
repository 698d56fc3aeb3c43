"""Job that publishes the dashboard's chart feed."""

from __future__ import annotations

from farelane.operators.charts import dashboard_charts, with_chart_json
from farelane.run_report import RunTimer, RunReport
from farelane.schemas import get_schema
from farelane.sources.table import Table
from farelane.sources.topics import Topic


def publish_chart_feed(topic: Topic, target: str) -> RunReport:
    """Overwrite the table at ``target`` with one row per chart, each with a ready-to-serve ``json`` payload."""
    timer = RunTimer("publish_chart_feed")
    charts = with_chart_json(dashboard_charts(topic.read()))
    table = Table.create(charts.sparkSession, target, get_schema(charts))
    chart_count = table.replace(charts)
    return timer.finish(table.read(), charts=chart_count)
