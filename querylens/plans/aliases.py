"""HR addresses that logins without an HR record may belong to, found by similar names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUGGESTIONS = 3
START_LENGTH = 3


def _starts(name: Column) -> Column:
    """The first characters of each part of a name, as in ['ale', 'par'] for alexander.parker."""
    parts = F.filter(F.split(name, "[-._]"), lambda part: part != "")
    return F.array_distinct(F.transform(parts, lambda part: F.substring(part, 1, START_LENGTH)))


def alias_suggestions(unresolved: DataFrame, addresses: DataFrame, known: DataFrame, most: int = SUGGESTIONS) -> DataFrame:
    """The ``most`` HR addresses whose names are most like that of each login.

    ``unresolved`` has user_email and query_count, ``addresses`` an email for each
    person, and ``known`` the identities of all logins. Only the text before '@'
    is compared. A login meets only the addresses that have a part with the same
    start, so not everyone is compared with everyone; ``taken`` marks
    addresses that some login resolves to already.
    """

    def named(df: DataFrame, email: str, side: str) -> DataFrame:
        name = F.substring_index(email, "@", 1)
        starts = _starts(name)
        return df.select("*", name.alias(f"{side}_name"), starts.alias(f"{side}_starts"), F.explode(starts).alias("start"))

    pairs = (
        named(unresolved.select("user_email", "query_count"), "user_email", "login")
        .join(named(addresses.select(F.col("email").alias("hr_email")), "hr_email", "hr"), "start")
        # Names that share several starts meet once for each; the first one counts.
        .where(F.col("start") == F.array_min(F.array_intersect("login_starts", "hr_starts")))
    )
    longer = F.greatest(F.length("login_name"), F.length("hr_name"))
    scored = pairs.select(
        "user_email", "hr_email", (F.lit(1.0) - F.levenshtein("login_name", "hr_name") / longer).alias("similarity"), "query_count"
    )
    best_first = Window.partitionBy("user_email").orderBy(F.desc("similarity"), "hr_email")
    best = scored.withColumn("suggestion_rank", F.row_number().over(best_first)).where(F.col("suggestion_rank") <= most)
    taken = known.select("hr_email", F.lit(True).alias("taken")).where("hr_email IS NOT NULL").distinct()
    return best.join(taken, "hr_email", "left").select(
        "user_email", "hr_email", "suggestion_rank", "similarity", "query_count", F.coalesce("taken", F.lit(False)).alias("taken")
    )
