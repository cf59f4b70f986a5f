"""Operators for going live: the action plan, the assistant's document index, the pilot
group, and how labels in force over time exposed findings and outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from govlens.functions import accessible, norm_key, rank_tier, scope_of, tier_rank
from govlens.functions.numbers import clean_match_count
from govlens.operators.access import eligible_users
from govlens.operators.graph import reachability
from govlens.operators.labeling import apply_label_policy, classify_documents, valid_reviews
from govlens.operators.licensing import canonical_department
from govlens.operators.sites import highest_labels

AS_OF = "2026-01-01T00:00:00Z"
DAY_MICROS = 86_400_000_000
PILOT_SHARE = 20
_DRAW_BUCKETS = 4096


def action_plan(sites: DataFrame, findings: DataFrame, docs: DataFrame, links: DataFrame,
                controls: DataFrame) -> DataFrame:
    """Per site id: its label today and under the standard policy, the anonymous links to
    revoke, the controls of its tier in alphabetical order, and the assistant's scope."""
    raised = apply_label_policy(highest_labels(sites), findings, docs)
    anonymous = links.where("link_type = 'anonymous'").groupBy("site_id").agg(F.count("*").alias("_links"))
    per_tier = controls.where("control is not null").groupBy(F.col("label").alias("policy_label")).agg(
        F.sort_array(F.collect_set("control")).alias("_controls"))
    protected = F.col("policy_label").isin("Internal", "Confidential", "Restricted")
    return raised.join(anonymous, "site_id", "left").join(per_tier, "policy_label", "left").select(
        "site_id", "new_label", "policy_label",
        F.when(protected, F.coalesce("_links", F.lit(0))).otherwise(0).cast("long").alias("links_to_revoke"),
        F.coalesce("_controls", F.array().cast("array<string>")).alias("controls"),
        scope_of("policy_label").alias("scope"))


def with_document_scope(docs: DataFrame, sites: DataFrame) -> DataFrame:
    """Add to documents that carry their ``document_label`` the ``site_label``, the higher of
    both as ``effective_label``, and the assistant's ``scope`` there."""
    return (docs.join(highest_labels(sites).withColumnRenamed("new_label", "site_label"), "site_id", "left")
            .withColumn("effective_label", rank_tier(F.greatest(tier_rank("document_label"), tier_rank("site_label"))))
            .withColumn("scope", scope_of("effective_label")))


def assistant_document_index(docs: DataFrame, sites: DataFrame, licenses: DataFrame,
                             grants: DataFrame) -> DataFrame:
    """For each document the higher of its own and its site's label, the assistant's scope
    there, and for conditional documents how many eligible users have a grant on the site.

    Grants are counted per site before they meet the documents; texts are not shuffled.
    """
    users = eligible_users(licenses).select("user_upn", norm_key("user_upn").alias("_user"))
    permitted = (grants.select(norm_key("user_upn").alias("_user"), "site_id").distinct().join(users, "_user")
                 .groupBy("site_id").agg(F.countDistinct("user_upn").alias("_users")))
    labelled = classify_documents(docs).select("doc_id", "site_id", F.col("label").alias("document_label"))
    joined = with_document_scope(labelled, sites).join(permitted, "site_id", "left")
    users_there = F.when(F.col("scope") == "conditional", F.coalesce("_users", F.lit(0))).when(
        F.col("scope") == "excluded", 0)
    return joined.select("doc_id", "site_id", "document_label", "site_label", "effective_label", "scope",
                         users_there.cast("long").alias("permitted_users"))


def pilot_group(licenses: DataFrame, aliases: DataFrame, seed: int = 1) -> DataFrame:
    """Draw one in twenty eligible accounts of each department, rounded up.

    Accounts are ordered by a hash of name and seed, so storage order does not matter.
    Counts of hash ranges show where a department's draw ends; only accounts in that one
    range are ranked, so no department has to fit one task.
    """
    drawn = F.xxhash64("user_upn", F.lit(seed))
    people = canonical_department(eligible_users(licenses), aliases).select(
        "user_upn", F.col("department_canonical").alias("department"), drawn.alias("_draw"),
        F.pmod(drawn, F.lit(_DRAW_BUCKETS)).alias("_bucket"))
    sizes = people.groupBy("department", "_bucket").agg(F.count("*").alias("_n"))
    whole = Window.partitionBy("department")
    before = F.coalesce(F.sum("_n").over(whole.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    places = sizes.select(F.col("department").alias("_department"), F.col("_bucket").alias("_of"),
                          (F.ceil(F.sum("_n").over(whole) / PILOT_SHARE) - before).alias("_places")).where("_places > 0")
    open_ = people.join(places, F.col("department").eqNullSafe(F.col("_department")) & (F.col("_bucket") == F.col("_of")))
    rank = F.row_number().over(Window.partitionBy("department", "_bucket").orderBy("_draw", "user_upn"))
    return open_.withColumn("_rank", rank).where("_rank <= _places").select("user_upn", "department")


def label_spells(sites: DataFrame, targets: DataFrame) -> DataFrame:
    """When each label of a site was in force: ``site_id``, ``label``, ``since``, ``until``
    (microseconds; the last spell never ends).

    A site has its own label until its first valid review, then that of the latest review;
    of reviews at the same time the higher tier counts.
    """
    own = highest_labels(sites)
    reviews = (valid_reviews(targets).groupBy("site_id", "reviewed_at").agg(F.max(tier_rank("target_label")).alias("_rank"))
               .join(own.select("site_id"), "site_id")
               .select("site_id", rank_tier("_rank").alias("label"), F.unix_micros("reviewed_at").alias("since")))
    starts = own.select("site_id", F.col("new_label").alias("label"), F.lit(-(1 << 62)).alias("since")).unionByName(reviews)
    following = F.lead("since").over(Window.partitionBy("site_id").orderBy("since"))
    return starts.withColumn("until", F.coalesce(following, F.lit(1 << 62)))


def _micros(time: str) -> Column:
    return F.unix_micros(F.lit(time).cast("timestamp"))


def exposure_duration(sites: DataFrame, detections: DataFrame, targets: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Days that each kind of finding of a site lay within the assistant's reach until ``as_of``."""
    found = (detections.where(clean_match_count("match_count") > 0).groupBy("site_id", "detection_type")
             .agg(F.min("scanned_at").alias("first_found_at")))
    spells = label_spells(sites, targets).where(accessible("label"))
    end = _micros(as_of)
    overlap = F.greatest(F.lit(0), F.least("until", end) - F.greatest("since", F.unix_micros("first_found_at")))
    return (found.join(spells, "site_id").groupBy("site_id", "detection_type", "first_found_at")
            .agg((F.sum(overlap) / DAY_MICROS).alias("exposed_days"),
                 F.max((F.col("since") <= end) & (F.col("until") > end)).alias("still_exposed"))
            .where("exposed_days > 0")
            .select("site_id", "detection_type", "first_found_at", "exposed_days", "still_exposed"))


def outputs_to_relabel(lineage: DataFrame, sites: DataFrame, targets: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Outputs whose sources now have a higher label than when the output was made."""
    made = lineage.where("output_id is not null").groupBy("output_id").agg(F.unix_micros(F.min("created_at")).alias("_made"))
    spells = label_spells(sites, targets).withColumn("_rank", tier_rank("label")).withColumnRenamed("site_id", "node")

    def in_force(time: Column) -> Column:
        return F.max(F.when((F.col("since") <= time) & (F.col("until") > time), F.col("_rank")))

    per_site = (reachability(lineage, "output_id", "source_id").select("output_id", "node").distinct()
                .join(made, "output_id").join(spells, "node").groupBy("output_id", "node")
                .agg(in_force(F.col("_made")).alias("_then"), in_force(_micros(as_of)).alias("_now")))
    tiers = range(5)  # sites per present tier: those above the old label are the raised ones
    per_output = per_site.groupBy("output_id").agg(
        F.max("_then").alias("_then"), F.max("_now").alias("_now"), *[F.count_if(F.col("_now") == t).alias(f"_{t}") for t in tiers])
    raised = sum(F.when(F.col("_then") < t, F.col(f"_{t}")).otherwise(0) for t in tiers)
    return per_output.where("_now > _then").select(
        "output_id", rank_tier("_then").alias("label_at_creation"), rank_tier("_now").alias("label_now"),
        raised.cast("long").alias("raised_sites"))
