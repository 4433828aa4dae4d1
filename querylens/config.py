"""Parameters of the workload models and reports.

Every deployment-specific value (catalog names, mail domains, cut-offs) lives
here so that jobs stay pure ``DataFrame -> DataFrame`` functions and callers
override one frozen object instead of editing code.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import date, datetime, timedelta, timezone

UTC = timezone.utc


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0, second: int = 0) -> datetime:
    """A timezone-aware UTC datetime, the only kind of run clock the jobs accept."""
    return datetime(year, month, day, hour, minute, second, tzinfo=UTC)


def as_utc(ts: datetime) -> datetime:
    """Interpret a naive datetime as UTC; convert an aware one to UTC."""
    if ts.tzinfo is None:
        return ts.replace(tzinfo=UTC)
    return ts.astimezone(UTC)


EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Default run clock of the models and reports, and the prior run used by the
# refresh jobs (six days earlier).
DEFAULT_AS_OF = utc(2024, 7, 1, 12)
DEFAULT_PREVIOUS_AS_OF = utc(2024, 6, 25, 12)


@dataclass(frozen=True)
class Config:
    # Catalogs whose table lists are monitored; removal dates are tracked only here.
    monitored_catalogs: tuple[str, ...] = ("lakehouse", "warehouse")
    # Engine, benchmark and log catalogs that never count as user tables.
    excluded_catalogs: tuple[str, ...] = ("system", "jmx", "tpch", "tpcds", "querylog_db")
    # Metadata schema dropped from the activity.
    excluded_schema: str = "information_schema"
    # LIKE patterns of temporary, build and metadata tables ('_' is a wildcard).
    excluded_table_patterns: tuple[str, ...] = ("tmp_%", "%__dbt_tmp%", "%$%")
    # Schemas hidden from the inventory snapshots.
    hidden_inventory_schemas: tuple[str, ...] = ("information_schema", "pg_catalog")

    # Look-back windows in days.
    backfill_days: int = 180
    usage_lookback_days: int = 7
    performance_lookback_days: int = 3

    # Idle-day cut-offs of the freshness status: over 180 stale, over 90 unused,
    # over 30 low_usage, otherwise active.
    stale_after_days: int = 180
    unused_after_days: int = 90
    low_usage_after_days: int = 30

    # Queue-time thresholds in milliseconds.
    queue_over_1s_ms: int = 1000
    queue_over_10s_ms: int = 10000
    # Relative accuracy parameter of the approximate percentiles.
    percentile_accuracy: int = 10000

    # Login classification and identity resolution.
    service_account_prefix: str = "sa_"
    system_login: str = "<system>"
    unknown_source: str = "<unknown>"
    unassigned_resource_group: str = "(unassigned)"
    legacy_domain: str = "legacy.example"
    primary_domain: str = "example.com"
    # Domains allowed to use the first.last handle fallback (restricted identity).
    handle_domains: tuple[str, ...] = ("example.com", "legacy.example", "partner.example")

    # Assistant context tiers: ranks up to tier1_rank, up to tier2_rank, rest.
    tier1_rank: int = 50
    tier2_rank: int = 200
    tier_labels: tuple[str, str, str] = (
        "Tier 1 - Core (always loaded)",
        "Tier 2 - Extended (on demand)",
        "Tier 3 - Discovery (name only)",
    )
    top_users_per_table: int = 3
    top_tables_per_team: int = 20
    most_queried_k: int = 50

    extra: dict = field(default_factory=dict, compare=False, hash=False)

    def with_(self, **changes) -> "Config":
        return replace(self, **changes)


DEFAULT_CONFIG = Config()


def window_start(as_of: datetime, days: int) -> datetime:
    return as_utc(as_of) - timedelta(days=days)


def day_of(as_of: datetime) -> date:
    return as_utc(as_of).date()
