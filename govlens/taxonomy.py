"""Vocabularies, default mappings and rule sets of the governance model.

Everything here is plain data. Operators take these values as defaults and accept
replacements, so a team can change a mapping or a policy without touching code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The four sensitivity tiers in rising order of harm, and the fifth state for a
# site that carries no usable label. Ranks order them for "highest label wins".
UNLABELED = "Unlabeled"
PUBLIC = "Public"
INTERNAL = "Internal"
CONFIDENTIAL = "Confidential"
RESTRICTED = "Restricted"

TIERS = (PUBLIC, INTERNAL, CONFIDENTIAL, RESTRICTED)
TIER_RANK = {UNLABELED: 0, PUBLIC: 1, INTERNAL: 2, CONFIDENTIAL: 3, RESTRICTED: 4}

# Labels the assistant can reach today: the open tiers plus everything unlabeled.
ASSISTANT_ACCESSIBLE_LABELS = (PUBLIC, INTERNAL, UNLABELED)

# Legacy label text -> new tier. Lookup is exact: case and surrounding spaces count,
# and anything not listed (including blank) becomes Unlabeled.
LEGACY_LABEL_MAP = {
    "Public": PUBLIC,
    "Internal": INTERNAL,
    "General": PUBLIC,
    "Confidential": CONFIDENTIAL,
    "Restricted": RESTRICTED,
    "Confidential / All Employees": INTERNAL,
    "Confidential / Anyone (not protected)": INTERNAL,
    "Confidential / Trusted People": CONFIDENTIAL,
    "Highly Confidential / Specific People": RESTRICTED,
}

# Site-name fragments that lift an Unlabeled site to Confidential (any case, substring).
ESCALATION_KEYWORDS = ("payroll", "sin", "pii_bundle", "records", "member")

# Raw match-count text that stands for "too many to count", and the value it gets.
MANY_TOKEN = "many"
MANY_VALUE = 5000

# Target assistant scope per tier; an Unlabeled site is excluded until reviewed.
ASSISTANT_SCOPE = {
    PUBLIC: "open",
    INTERNAL: "open",
    CONFIDENTIAL: "conditional",
    RESTRICTED: "excluded",
    UNLABELED: "excluded",
}

# Mis-decoded punctuation (UTF-8 read as Windows-1252) and its repair, longest first.
MOJIBAKE_REPLACEMENTS = (
    ("â€”", "—"),
    ("â€“", "–"),
    ("â€™", "’"),
    ('â€"', "—"),
    ("Ã©", "é"),
)


@dataclass(frozen=True)
class DocumentRule:
    """One keyword rule: every group must have a term present (substring match)."""

    rule_id: int
    label: str
    descriptor: str | None
    all_of: tuple[tuple[str, ...], ...] = field(default_factory=tuple)


# Privilege trigger terms shared by the first three document rules.
PRIVILEGE_TRIGGER = ("in camera", "do not forward", "privileged")

# Ordered document rules: the first rule whose groups all match wins; the last has
# no condition and catches everything else, empty text included.
DOCUMENT_RULES = (
    DocumentRule(1, RESTRICTED, "Proceedings",
                 (PRIVILEGE_TRIGGER, ("committee", "proceedings", "leadership", "meeting"))),
    DocumentRule(2, RESTRICTED, "Legal", (PRIVILEGE_TRIGGER, ("legal", "counsel"))),
    DocumentRule(3, RESTRICTED, None, (PRIVILEGE_TRIGGER,)),
    DocumentRule(4, CONFIDENTIAL, "Audit", (("audit", "review findings", "investigation"),)),
    DocumentRule(5, CONFIDENTIAL, "Commercial",
                 (("procurement", "vendor contract", "bid evaluation"),)),
    DocumentRule(6, CONFIDENTIAL, "Financial",
                 (("budget", "invoice", "financial results", "expense claim"),)),
    DocumentRule(7, CONFIDENTIAL, "People",
                 (("sin", "employee records", "hiring records", "salary"),)),
    DocumentRule(8, PUBLIC, None, (("approved for release", "public assembly website"),)),
    DocumentRule(9, INTERNAL, None, ()),
)

# Separator between a label and its descriptor: space, em dash (U+2014), space.
LABEL_DESCRIPTOR_SEPARATOR = " — "


@dataclass(frozen=True)
class LabelPolicy:
    """Signals that raise a site's label, and the tie-break order of descriptors.

    finding_types: detection type -> (tier, descriptor), for findings with a positive count.
    text_terms: lower-case substrings of a site's documents -> (tier, descriptor).
    directories: stripped, lower-cased document directory -> (tier, descriptor).
    descriptor_order: earlier descriptors win among signals at the winning tier.
    """

    name: str
    finding_types: dict
    text_terms: dict
    directories: dict
    descriptor_order: tuple[str, ...]


# Auto-labelling policy as published in the rollout plan.
STANDARD_POLICY = LabelPolicy(
    name="standard",
    finding_types={
        "SIN": (CONFIDENTIAL, "People"),
        "CreditCard": (CONFIDENTIAL, "Financial"),
        "APIKey_Secret": (CONFIDENTIAL, "Security"),
        "BudgetPattern": (CONFIDENTIAL, "Financial"),
        "Privileged_keyword": (RESTRICTED, "Legal"),
    },
    text_terms={
        "in camera": (RESTRICTED, "Legal"),
        "legal opinion": (RESTRICTED, "Legal"),
        "solicitor-client": (RESTRICTED, "Legal"),
    },
    directories={
        "executive": (RESTRICTED, "Proceedings"),
        "leadership": (RESTRICTED, "Proceedings"),
    },
    descriptor_order=("Legal", "Proceedings", "People", "Security", "Financial"),
)

# The stricter policy of the ethics memo: identifiers and secrets go to Restricted,
# and the HR, finance and audit directories are Confidential.
STRICT_POLICY = LabelPolicy(
    name="strict",
    finding_types={
        "SIN": (RESTRICTED, "People"),
        "CreditCard": (RESTRICTED, "Financial"),
        "APIKey_Secret": (RESTRICTED, "Security"),
        "BudgetPattern": (CONFIDENTIAL, "Financial"),
        "Privileged_keyword": (RESTRICTED, "Legal"),
    },
    text_terms={
        "in camera": (RESTRICTED, "Legal"),
        "privileged": (RESTRICTED, "Legal"),
    },
    directories={
        "hr": (CONFIDENTIAL, "People"),
        "finance": (CONFIDENTIAL, "Financial"),
        "audit": (CONFIDENTIAL, "Audit"),
    },
    descriptor_order=("Legal", "Proceedings", "People", "Security", "Financial", "Audit"),
)

POLICIES = {STANDARD_POLICY.name: STANDARD_POLICY, STRICT_POLICY.name: STRICT_POLICY}

# Licence SKU that may use the assistant, and the SKUs that need an upgrade first.
ELIGIBLE_SKUS = ("E7",)
UPGRADE_SKUS = ("E5", "E3")
ACTIVE_STATUS = "active"
DEFAULT_CLAIMED_HEADCOUNT = 900

# Placeholder for a sharing link without an external domain.
NO_DOMAIN = "NOT_APPLICABLE"
ANY_DOMAIN = "(any)"
