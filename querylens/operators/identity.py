"""Identity resolution: from a login to a user type, an HR record and its roles.

Resolution runs once per distinct login, never per activity row: the models
aggregate first and join the (small) identity frame afterwards, so a hot
service account does not skew the enrichment joins.

Precedence for the HR address: a manual alias, else the legacy-domain bridge,
else the login itself. The HR record is the directory row with that address;
only when there is none, the row whose ``first.last`` handle equals the part
of the address before '@'. The fallback is per row: a direct match's NULL
fields are never filled from a namesake. Roles always follow the login.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querylens.config import DEFAULT_CONFIG, Config
from querylens.functions.columns import login, user_type
from querylens.operators.grouping import asc, first_in_group

HR_FIELDS = ("full_name", "job_title", "cost_center", "cost_center_hierarchy")


def employee_directory(employees: DataFrame) -> DataFrame:
    """Matchable HR rows: not deleted (NULL flag dropped), both names present; inactive kept."""
    kept = employees.where(
        (F.col("is_deleted") == F.lit(False)) & F.col("first_name").isNotNull() & F.col("last_name").isNotNull()
    )
    return kept.select(
        F.lower("primary_work_email").alias("email"),
        F.concat(F.lower("first_name"), F.lit("."), F.lower("last_name")).alias("handle"),
        *HR_FIELDS,
        "active_status",
    )


def _best(directory: DataFrame, key: str) -> DataFrame:
    order = [
        asc(F.when(F.col("active_status") == F.lit(1), F.lit(0)).otherwise(F.lit(1))),
        *[asc(f) for f in HR_FIELDS],
    ]
    return first_in_group(directory, [key], order, list(HR_FIELDS))


def employees_by_email(directory: DataFrame) -> DataFrame:
    """One HR row per address: active first, then smallest name, title, cost center, hierarchy."""
    return _best(directory.where(F.col("email").isNotNull()), "email")


def employees_by_handle(directory: DataFrame) -> DataFrame:
    """One HR row per first.last handle, chosen as by address; namesakes share one row."""
    return _best(directory, "handle")


def user_roles(grants: DataFrame, roles: DataFrame) -> DataFrame:
    """Distinct role names per lower-cased login, sorted by code point.

    Unknown roles and NULL logins drop out. The set per login is bounded by the
    number of roles, so ``collect_set`` never grows with the data.
    """
    named = grants.where(F.col("subject_user").isNotNull()).join(
        roles.select(F.col("id").alias("role_id"), F.col("name")), "role_id", "inner"
    )
    return named.groupBy(F.lower("subject_user").alias("user_email")).agg(
        F.array_sort(F.collect_set("name")).alias("roles")
    )


def domain_bridge_matches(logins: DataFrame, by_email: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Legacy-domain logins whose local part has a primary-domain HR address.

    ``logins`` has a ``user_email`` column (lower-cased logins, may repeat).
    """
    legacy = (
        logins.select(F.col("user_email").alias("login_email"))
        .where(F.col("login_email").endswith("@" + cfg.legacy_domain))
        .distinct()
        .withColumn(
            "hr_email",
            F.concat(F.substring_index("login_email", "@", 1), F.lit("@" + cfg.primary_domain)),
        )
    )
    return legacy.join(by_email.select(F.col("email").alias("hr_email")), "hr_email", "left_semi").select(
        "login_email", "hr_email"
    )


def log_logins(log: DataFrame) -> DataFrame:
    """Distinct lower-cased logins of a log (NULL is one value).

    Identity for a model is resolved from its input log's logins rather than
    from the model's own rows: this is a one-column scan of the log, whereas
    deriving the logins from an aggregated model would make Spark evaluate the
    model's whole join and aggregation a second time.
    """
    return log.select(login(F.col("usr")).alias("user_email")).distinct()


def resolve_identity(
    logins: DataFrame,
    employees: DataFrame,
    grants: DataFrame,
    roles: DataFrame,
    aliases: DataFrame | None,
    cfg: Config = DEFAULT_CONFIG,
    *,
    use_aliases: bool = True,
    use_bridge: bool = True,
    handle_domains: Sequence[str] | None = None,
) -> DataFrame:
    """One identity row per distinct ``user_email`` of ``logins``.

    With ``use_aliases``/``use_bridge`` off, the HR address is the login itself.
    ``handle_domains`` restricts the handle fallback to logins whose domain
    (after the last '@') is listed.
    """
    base = logins.select("user_email").distinct()
    directory = employee_directory(employees)
    by_email = employees_by_email(directory)
    by_handle = employees_by_handle(directory)

    hr = F.col("user_email")
    if use_aliases and aliases is not None:
        # One alias per login even if the table repeats one (the smallest target
        # wins), so the join can never multiply a login's rows.
        unique_aliases = aliases.groupBy("login_email").agg(F.min("hr_email").alias("hr_email"))
        alias_map = unique_aliases.select(F.col("login_email").alias("user_email"), F.col("hr_email").alias("_alias"))
        base = base.join(alias_map, "user_email", "left")
    else:
        base = base.withColumn("_alias", F.lit(None).cast("string"))
    if use_bridge:
        bridge = domain_bridge_matches(base, by_email, cfg).select(
            F.col("login_email").alias("user_email"), F.col("hr_email").alias("_bridge")
        )
        base = base.join(bridge, "user_email", "left")
    else:
        base = base.withColumn("_bridge", F.lit(None).cast("string"))
    base = base.withColumn("hr_email", F.coalesce(F.col("_alias"), F.col("_bridge"), hr))

    direct = by_email.select(
        F.col("email").alias("hr_email"), F.lit(True).alias("_direct"), *[F.col(f).alias(f"_d_{f}") for f in HR_FIELDS]
    )
    matched = base.join(direct, "hr_email", "left")

    handle_key = F.when(F.col("_direct").isNull(), F.substring_index("hr_email", "@", 1))
    if handle_domains is not None:
        domains = [d.lower() for d in handle_domains]
        handle_key = F.when(
            F.col("_direct").isNull() & F.substring_index("user_email", "@", -1).isin(*domains),
            F.substring_index("hr_email", "@", 1),
        )
    fallback = by_handle.select(
        F.col("handle").alias("_handle"), F.lit(True).alias("_fb"), *[F.col(f).alias(f"_h_{f}") for f in HR_FIELDS]
    )
    matched = matched.withColumn("_handle", handle_key).join(fallback, "_handle", "left")

    def pick(f: str):
        return F.when(F.col("_direct").isNotNull(), F.col(f"_d_{f}")).otherwise(F.col(f"_h_{f}"))

    resolved = matched.select(
        "user_email",
        "hr_email",
        user_type(F.col("user_email"), cfg).alias("user_type"),
        pick("full_name").alias("employee_name"),
        pick("job_title").alias("job_title"),
        pick("cost_center").alias("cost_center"),
        pick("cost_center_hierarchy").alias("cost_center_hierarchy"),
        (F.col("_direct").isNotNull() | F.col("_fb").isNotNull()).alias("hr_matched"),
    )
    with_roles = resolved.join(user_roles(grants, roles), "user_email", "left")
    return with_roles.select(
        "user_email",
        "hr_email",
        "user_type",
        "employee_name",
        "job_title",
        "cost_center",
        "cost_center_hierarchy",
        "roles",
        "hr_matched",
    )


IDENTITY_OUTPUT = (
    "user_email",
    "hr_email",
    "user_type",
    "employee_name",
    "job_title",
    "cost_center",
    "cost_center_hierarchy",
    "roles",
)


def login_identity(
    log: DataFrame,
    employees: DataFrame,
    grants: DataFrame,
    roles: DataFrame,
    aliases: DataFrame | None,
    cfg: Config = DEFAULT_CONFIG,
    **options,
) -> DataFrame:
    """Identity of every distinct lower-cased login of the log."""
    return resolve_identity(log_logins(log), employees, grants, roles, aliases, cfg, **options).select(
        *IDENTITY_OUTPUT
    )


def enrich(rows: DataFrame, identity: DataFrame) -> DataFrame:
    """Attach the identity block to rows keyed by ``user_email``, NULL matching NULL.

    ``identity`` holds one row per login, so the join never fans out.
    """
    ident = identity.select(
        F.col("user_email").alias("_login"),
        "user_type",
        "employee_name",
        "job_title",
        "cost_center",
        "cost_center_hierarchy",
        "roles",
    )
    joined = rows.join(ident, rows["user_email"].eqNullSafe(ident["_login"]), "left")
    return joined.drop("_login")
