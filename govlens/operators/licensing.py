"""Licence operators: cleaning, readiness counts, cohorts, staleness and departments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlens.functions import norm_key, parse_signin, strip
from govlens.taxonomy import ACTIVE_STATUS, DEFAULT_CLAIMED_HEADCOUNT, ELIGIBLE_SKUS, UPGRADE_SKUS

UNKNOWN_DEPARTMENT = "Unknown"


def fill_department(licenses: DataFrame, placeholder: str = UNKNOWN_DEPARTMENT) -> DataFrame:
    """Null or empty department becomes ``placeholder``; other text is unchanged."""
    dept = F.col("department")
    return licenses.withColumn(
        "department", F.when(dept.isNull() | (dept == ""), F.lit(placeholder)).otherwise(dept))


def normalize_accounts(licenses: DataFrame) -> DataFrame:
    """Status stripped and lower-cased; SKU stripped and upper-cased; nulls stay null."""
    return (licenses.withColumn("account_status", F.lower(strip("account_status")))
            .withColumn("license_sku", F.upper(strip("license_sku"))))


def parse_last_signin(licenses: DataFrame) -> DataFrame:
    """Add ``last_signin_clean`` (zone-less timestamp; never, blank, bad text -> null)."""
    return licenses.withColumn("last_signin_clean", parse_signin("last_signin"))


def clean_licenses(licenses: DataFrame) -> DataFrame:
    cleaned = parse_last_signin(normalize_accounts(fill_department(licenses)))
    return cleaned.select("user_upn", "display_name", "department", "license_sku",
                          "account_status", "last_signin_clean")


def null_profile(licenses: DataFrame) -> DataFrame:
    """Rows, raw missing departments and unusable sign-ins, in one pass."""
    dept = F.col("department")
    return licenses.agg(
        F.count("*").alias("rows"),
        F.count_if(dept.isNull() | (dept == "")).alias("missing_departments"),
        F.count_if(parse_signin("last_signin").isNull()).alias("null_signins"))


def license_audit(clean: DataFrame, claimed_headcount: int = DEFAULT_CLAIMED_HEADCOUNT) -> DataFrame:
    """Active accounts per SKU and overall, beside the claimed headcount, in one pass."""
    active = F.col("account_status") == ACTIVE_STATUS
    sku = F.col("license_sku")
    return clean.agg(
        F.count_if(active & (sku == "E7")).alias("active_e7"),
        F.count_if(active & (sku == "E5")).alias("active_e5"),
        F.count_if(active & (sku == "E3")).alias("active_e3"),
        F.count_if(active).alias("active_accounts"),
    ).withColumn("claimed_headcount", F.lit(claimed_headcount).cast("bigint"))


def license_cohorts(clean: DataFrame, eligible=ELIGIBLE_SKUS, upgrade=UPGRADE_SKUS) -> DataFrame:
    """Active accounts split into 'eligible' and 'upgrade'; other SKUs give no row."""
    cohort = (F.when(F.col("license_sku").isin(*eligible), F.lit("eligible"))
              .when(F.col("license_sku").isin(*upgrade), F.lit("upgrade")))
    return (clean.filter(F.col("account_status") == ACTIVE_STATUS)
            .withColumn("cohort", cohort)
            .filter(F.col("cohort").isNotNull()))


def stale_licenses(clean: DataFrame, as_of: dt.datetime = dt.datetime(2026, 1, 1),
                   days: int = 90) -> DataFrame:
    """Eligible accounts that never signed in, or not within ``days`` before ``as_of``."""
    # As text, because a datetime literal would pass through the machine's time zone.
    as_of_lit = F.lit(as_of.isoformat(" ")).cast("timestamp_ntz")
    cutoff = F.lit((as_of - dt.timedelta(days=days)).isoformat(" ")).cast("timestamp_ntz")
    eligible = license_cohorts(clean).filter(F.col("cohort") == "eligible")
    seen = F.col("last_signin_clean")
    days_since = F.floor(F.timestamp_diff("MICROSECOND", seen, as_of_lit) / F.lit(86_400_000_000))
    return (eligible.filter(seen.isNull() | (seen < cutoff))
            .select("user_upn", "display_name", "last_signin_clean",
                    days_since.cast("int").alias("days_since")))


def department_aliases(aliases: DataFrame) -> DataFrame:
    """Alias table keyed by normalised alias; one canonical name per key."""
    return (aliases.select(norm_key("alias").alias("_dept_key"), F.col("department"))
            .groupBy("_dept_key").agg(F.min("department").alias("_canonical")))


def canonical_department(df: DataFrame, aliases: DataFrame, column: str = "department",
                         target: str = "department_canonical") -> DataFrame:
    """Add ``target``: the alias table's department for ``column``, else ``column``.

    The alias table is a short reference list; Spark broadcasts it by its measured
    size (``spark.sql.autoBroadcastJoinThreshold``) and falls back to a shuffle join.
    """
    keyed = df.withColumn("_dept_key", norm_key(column))
    joined = keyed.join(department_aliases(aliases), "_dept_key", "left")
    return joined.withColumn(target, F.coalesce("_canonical", column)).drop("_dept_key", "_canonical")


def canonicalize_departments(clean: DataFrame, aliases: DataFrame) -> DataFrame:
    return canonical_department(clean, aliases).select("user_upn", "department",
                                                       "department_canonical")
