"""Workload insights on Spark.

Turns a SQL warehouse's query history into answers about which tables matter,
who depends on them and what they cost: incremental per-table usage, per-login
access and daily performance models, identity resolution of logins, and the
priority, team, cost and cleanup reports built on them.
"""

from querylens.config import DEFAULT_CONFIG, Config

__all__ = ["Config", "DEFAULT_CONFIG"]
