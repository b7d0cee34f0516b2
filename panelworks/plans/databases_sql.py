"""DuckDB reference queries for the jobs in ``databases`` when run with their default queries."""

from panelworks.plans.databases import TEAM_WORKLOAD

SQL_SCAN = "SELECT * FROM run_log WHERE status IS DISTINCT FROM 1"

CALLER_SQL_QUERY = TEAM_WORKLOAD
