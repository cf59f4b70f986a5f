"""Labelling operators: document rules, label policies, reviews, scope and inheritance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlens.functions import assigned_label, document_rule, norm_key, rank_tier, scope_of, tier_rank
from govlens.functions.labels import literal_map
from govlens.operators.detections import with_clean_count
from govlens.taxonomy import DOCUMENT_RULES, STANDARD_POLICY, TIER_RANK, LabelPolicy


def classify_documents(docs: DataFrame, rules=DOCUMENT_RULES, whole_word: bool = False) -> DataFrame:
    """Add ``label``, ``descriptor``, ``rule_id`` and ``assigned_label`` by the first
    matching keyword rule. A projection: no shuffle, no Python."""
    rule = document_rule("text", rules, whole_word)
    return (docs.withColumn("_rule", rule)
            .withColumn("label", F.col("_rule.label"))
            .withColumn("descriptor", F.col("_rule.descriptor"))
            .withColumn("rule_id", F.col("_rule.rule_id"))
            .withColumn("assigned_label", assigned_label("label", "descriptor"))
            .drop("_rule"))


def assistant_scope(sites: DataFrame, label: str = "new_label") -> DataFrame:
    """Target scope per site: open (Public, Internal), conditional (Confidential),
    excluded (Restricted, Unlabeled)."""
    return sites.select("site_id", label, scope_of(label).alias("scope"))


# ---------------------------------------------------------------- label policies

def _signal(tier: str, descriptor: str | None, order: tuple[str, ...]) -> F.Column:
    """Signal as a struct ordered by (rank, -descriptor priority) for ``max``."""
    priority = order.index(descriptor) if descriptor in order else len(order)
    return F.struct(F.lit(TIER_RANK[tier]).alias("rank"), F.lit(-priority).alias("neg_priority"),
                    F.lit(descriptor).cast("string").alias("descriptor"))


def _case(key: F.Column, mapping: dict, order: tuple[str, ...]) -> F.Column | None:
    out = None
    for value, (tier, descriptor) in mapping.items():
        sig = _signal(tier, descriptor, order)
        out = F.when(key == value, sig) if out is None else out.when(key == value, sig)
    return out


def _finding_signal(policy: LabelPolicy) -> F.Column:
    return _case(F.col("detection_type"), policy.finding_types, policy.descriptor_order)


def _document_signal(policy: LabelPolicy) -> F.Column:
    """The stronger signal of a document's terms (in ``_lowered``) and its directory."""
    order = policy.descriptor_order
    text_signal = None
    # Terms are tested strongest first, so the first hit is the document's best text signal.
    ranked_terms = sorted(policy.text_terms.items(),
                          key=lambda kv: (-TIER_RANK[kv[1][0]], order.index(kv[1][1])
                                          if kv[1][1] in order else len(order)))
    for term, (tier, descriptor) in ranked_terms:
        sig = _signal(tier, descriptor, order)
        hit = F.col("_lowered").contains(term)
        text_signal = F.when(hit, sig) if text_signal is None else text_signal.when(hit, sig)
    return F.greatest(text_signal, _case(norm_key("directory"), policy.directories, order))


def document_signals(docs: DataFrame, *policies: LabelPolicy) -> DataFrame:
    """Add each document's strongest signal under each policy, in a column named for the policy."""
    # Lower-cased once per document in its own projection, so each term test reuses it.
    lowered = docs.withColumn("_lowered", F.lower(F.coalesce(F.col("text"), F.lit(""))))
    return lowered.withColumns({p.name: _document_signal(p) for p in policies}).drop("_lowered")


def policy_signals(findings: DataFrame, documents: DataFrame, *policies: LabelPolicy) -> DataFrame:
    """Strongest signal per site id under each policy, from one pass over both inputs.

    Columns: ``site_id`` and for each policy its name, holding the max of struct(rank,
    -descriptor priority, descriptor) or null. ``findings`` has (site_id, detection_type,
    match_count_clean). Finding signals need a positive clean count; a finding's existence
    does not depend on de-duplication, so raw rows are reduced directly with a partial
    aggregation. ``documents`` comes from ``document_signals``.
    """
    types = sorted({t for policy in policies for t in policy.finding_types})
    finding = (findings.filter((F.col("match_count_clean") > 0) & F.col("detection_type").isin(*types))
               .select("site_id", *[_finding_signal(p).alias(p.name) for p in policies]))
    document = documents.select("site_id", *[p.name for p in policies])
    return (finding.unionByName(document)
            .groupBy("site_id").agg(*[F.max(p.name).alias(p.name) for p in policies]))


def counted_findings(detections: DataFrame) -> DataFrame:
    """Raw detection rows reduced to the columns a policy reads, with clean counts."""
    return with_clean_count(detections.select("site_id", "detection_type", "match_count"))


def _raised(signal: str, base_rank):
    """(policy rank, descriptor) from a joined signal column and the site's own rank."""
    sig_rank = F.coalesce(F.col(f"{signal}.rank"), F.lit(-1))
    policy_rank = F.greatest(base_rank, sig_rank)
    return policy_rank, F.when(sig_rank == policy_rank, F.col(f"{signal}.descriptor"))


def apply_label_policy(sites: DataFrame, findings: DataFrame, docs: DataFrame,
                       policy: LabelPolicy = STANDARD_POLICY) -> DataFrame:
    """Raise each cleaned site's label to its strongest policy signal; see ``raise_labels``."""
    return raise_labels(sites, findings, document_signals(docs, policy), policy)


def raise_labels(sites: DataFrame, findings: DataFrame, documents: DataFrame, policy: LabelPolicy) -> DataFrame:
    """Raise labels from findings and from documents that already carry their signals; never lower one.

    ``findings`` comes from ``counted_findings`` (scan exports) or from a content
    scan. ``descriptor`` is that of the best signal at the resulting tier, null when
    no signal reaches it. ``raised`` marks sites whose label went up. Signals are
    reduced to one row per site before they meet the sites.
    """
    signals = policy_signals(findings, documents, policy).withColumnRenamed(policy.name, "signal")
    joined = sites.select("site_id", "new_label").join(signals, "site_id", "left")
    base_rank = tier_rank("new_label")
    policy_rank, descriptor = _raised("signal", base_rank)
    return joined.select(
        "site_id", "new_label",
        rank_tier(policy_rank).alias("policy_label"),
        descriptor.alias("descriptor"),
        (policy_rank > base_rank).alias("raised"),
    )


def compare_policies(sites: DataFrame, findings: DataFrame, docs: DataFrame,
                     first: LabelPolicy, second: LabelPolicy) -> DataFrame:
    """Each site's label under two policies side by side, and whether they differ."""
    joined = sites.select("site_id", "new_label").join(
        policy_signals(findings, document_signals(docs, first, second), first, second), "site_id", "left")
    base_rank = tier_rank("new_label")
    rank_a, _ = _raised(first.name, base_rank)
    rank_b, _ = _raised(second.name, base_rank)
    return joined.select("site_id", "new_label", rank_tier(rank_a).alias(f"{first.name}_label"),
                         rank_tier(rank_b).alias(f"{second.name}_label"),
                         (rank_a != rank_b).alias("differs"))


# ---------------------------------------------------------------- reviews

def valid_reviews(targets: DataFrame) -> DataFrame:
    """Reviews whose stripped target label is one of the four tiers in any case,
    rewritten in the tier's own capitalisation."""
    canon = literal_map({t.lower(): t for t in TIER_RANK if t != "Unlabeled"})
    label = canon[norm_key("target_label")]
    return (targets.withColumn("target_label", label)
            .filter(F.col("target_label").isNotNull() & F.col("site_id").isNotNull()))


def review_labels(reviews: DataFrame) -> DataFrame:
    """The valid label that each site got last; of labels of one time the highest."""
    last = F.max(F.struct("reviewed_at", tier_rank("target_label").alias("rank")))["rank"]
    return valid_reviews(reviews).groupBy("site_id").agg(rank_tier(last).alias("target_label"))


def latest_reviews(targets: DataFrame) -> DataFrame:
    """The applied review per site: latest ``reviewed_at``, then higher tier, then the
    alphabetically first descriptor (null last). An order-independent maximum, so
    applying reviews in any batches gives the same result."""
    reviews = valid_reviews(targets).withColumn("_rank", tier_rank("target_label"))
    best = reviews.groupBy("site_id").agg(
        F.max(F.struct("reviewed_at", "_rank")).alias("_best"))
    top = reviews.join(best, "site_id").filter(
        (F.col("reviewed_at") == F.col("_best.reviewed_at")) & (F.col("_rank") == F.col("_best._rank")))
    return top.groupBy("site_id", "target_label", "reviewed_at").agg(
        F.min("descriptor").alias("descriptor"))


def assign_target_labels(sites: DataFrame, targets: DataFrame) -> DataFrame:
    """Compare each site's new label with its applied review: under, over, match or
    unreviewed."""
    joined = sites.select("site_id", "new_label").join(latest_reviews(targets), "site_id", "left")
    diff = tier_rank("new_label") - tier_rank("target_label")
    status = (F.when(F.col("target_label").isNull(), "unreviewed")
              .when(diff < 0, "under").when(diff > 0, "over").otherwise("match"))
    return joined.select("site_id", "new_label", "target_label", "descriptor",
                         status.alias("status"))


def merge_reviews(site_labels: DataFrame, targets: DataFrame) -> DataFrame:
    """Merge new reviews into a site label table by site_id.

    ``site_labels`` has (site_id, new_label, effective_label, descriptor, reviewed_at).
    A site keeps its applied review unless a new one ranks above it by (reviewed_at,
    tier, descriptor first alphabetically); reviews of unknown sites are dropped.
    Re-merging the same reviews changes nothing.
    """
    incoming = latest_reviews(targets).select(
        "site_id", F.col("target_label").alias("_label"), F.col("descriptor").alias("_desc"),
        F.col("reviewed_at").alias("_at"))
    joined = site_labels.join(incoming, "site_id", "left")
    cur_rank = F.when(F.col("reviewed_at").isNotNull(), tier_rank("effective_label"))
    new_rank = tier_rank("_label")
    newer = F.col("_at").isNotNull() & (
        F.col("reviewed_at").isNull()
        | (F.col("_at") > F.col("reviewed_at"))
        | ((F.col("_at") == F.col("reviewed_at")) & (new_rank > cur_rank))
        | ((F.col("_at") == F.col("reviewed_at")) & (new_rank == cur_rank)
           & F.col("_desc").isNotNull()
           & (F.col("descriptor").isNull() | (F.col("_desc") < F.col("descriptor")))))
    return joined.select(
        "site_id", "new_label",
        F.when(newer, F.col("_label")).otherwise(F.col("effective_label")).alias("effective_label"),
        F.when(newer, F.col("_desc")).otherwise(F.col("descriptor")).alias("descriptor"),
        F.when(newer, F.col("_at")).otherwise(F.col("reviewed_at")).alias("reviewed_at"),
    )


def initial_site_labels(sites: DataFrame) -> DataFrame:
    """A site label table before any review: effective label is the new label."""
    return sites.select("site_id", "new_label", F.col("new_label").alias("effective_label"),
                        F.lit(None).cast("string").alias("descriptor"),
                        F.lit(None).cast("timestamp").alias("reviewed_at"))


# ---------------------------------------------------------------- inheritance

def inherit_labels(lineage: DataFrame, sites: DataFrame) -> DataFrame:
    """One hop: each output takes the highest label of its directly named sites.

    ``flagged`` marks outputs with any Restricted, Unlabeled, unknown or null source.
    """
    edges = lineage.select("output_id", "source_id")
    labelled = edges.join(sites.select(F.col("site_id").alias("source_id"), "new_label"),
                          "source_id", "left")
    rank = tier_rank("new_label")
    risky = (F.col("new_label").isNull() | F.col("new_label").isin("Restricted", "Unlabeled"))
    return (labelled.groupBy("output_id")
            .agg(F.max(rank).alias("_rank"),
                 F.countDistinct("source_id").alias("sources"),
                 F.max(risky).alias("flagged"))
            .select("output_id", rank_tier(F.col("_rank")).alias("inherited_label"),
                    "sources", "flagged"))
