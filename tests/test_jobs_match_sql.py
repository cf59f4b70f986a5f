"""Every job with reference SQL returns exactly the SQL's rows on the test tables,
including the small table copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from govlens.plans import audit, documents, policy, risk, sharing_access
from tests.conftest import assert_matches_sql, data_root

CASES = [
    ("audit_datapack_clean", audit.audit_datapack_clean, audit.AUDIT_DATAPACK_CLEAN_SQL),
    ("site_export_validation", audit.site_export_validation, audit.SITE_EXPORT_VALIDATION_SQL),
    ("standardize_site_dates", audit.standardize_site_dates, audit.STANDARDIZE_SITE_DATES_SQL),
    ("legacy_label_map", audit.legacy_label_map, audit.LEGACY_LABEL_MAP_SQL),
    ("escalate_unlabeled_sites", audit.escalate_unlabeled_sites, audit.ESCALATE_UNLABELED_SITES_SQL),
    ("assistant_accessible_sites", audit.assistant_accessible_sites,
     audit.ASSISTANT_ACCESSIBLE_SITES_SQL),
    ("label_coverage", audit.label_coverage, audit.LABEL_COVERAGE_SQL),
    ("repair_mojibake", audit.repair_mojibake, audit.REPAIR_MOJIBAKE_SQL),
    ("resolve_duplicate_sites", audit.resolve_duplicate_sites, audit.RESOLVE_DUPLICATE_SITES_SQL),
    ("duplicate_site_conflicts", audit.duplicate_site_conflicts, audit.DUPLICATE_SITE_CONFLICTS_SQL),
    ("clean_match_counts", audit.clean_match_counts, audit.CLEAN_MATCH_COUNTS_SQL),
    ("dedup_scan_records", audit.dedup_scan_records, audit.DEDUP_SCAN_RECORDS_SQL),
    ("dedup_findings", audit.dedup_findings, audit.DEDUP_FINDINGS_SQL),
    ("clean_sharing_links", audit.clean_sharing_links, audit.CLEAN_SHARING_LINKS_SQL),
    ("contradictory_links", audit.contradictory_links, audit.CONTRADICTORY_LINKS_SQL),
    ("broken_invites", audit.broken_invites, audit.BROKEN_INVITES_SQL),
    ("clean_licenses", audit.clean_licenses, audit.CLEAN_LICENSES_SQL),
    ("license_null_profile", audit.license_null_profile, audit.LICENSE_NULL_PROFILE_SQL),
    ("license_audit", audit.license_audit, audit.LICENSE_AUDIT_SQL),
    ("license_cohorts", audit.license_cohorts, audit.LICENSE_COHORTS_SQL),
    ("stale_licenses", audit.stale_licenses, audit.STALE_LICENSES_SQL),
    ("canonicalize_departments", audit.canonicalize_departments, audit.CANONICALIZE_DEPARTMENTS_SQL),
    ("identity_directory", audit.identity_directory, audit.IDENTITY_DIRECTORY_SQL),
    ("assistant_exposure_report", risk.assistant_exposure_report,
     risk.ASSISTANT_EXPOSURE_REPORT_SQL),
    ("risk_grid", risk.risk_grid, risk.RISK_GRID_SQL),
    ("scan_pass_grid", risk.scan_pass_grid, risk.SCAN_PASS_GRID_SQL),
    ("exposure_series", risk.exposure_series, risk.EXPOSURE_SERIES_SQL),
    ("readiness_kpis", risk.readiness_kpis, risk.READINESS_KPIS_SQL),
    ("detection_rollup", risk.detection_rollup, risk.DETECTION_ROLLUP_SQL),
    ("site_risk_summary", risk.site_risk_summary, risk.SITE_RISK_SUMMARY_SQL),
    ("orphan_detections", risk.orphan_detections, risk.ORPHAN_DETECTIONS_SQL),
    ("exposure_by_owner", risk.exposure_by_owner, risk.EXPOSURE_BY_OWNER_SQL),
    ("top_exposed_sites", risk.top_exposed_sites, risk.TOP_EXPOSED_SITES_SQL),
    ("label_type_matrix", risk.label_type_matrix, risk.LABEL_TYPE_MATRIX_SQL),
    ("monthly_detection_trend", risk.monthly_detection_trend, risk.MONTHLY_DETECTION_TREND_SQL),
    ("guest_exposure_sites", risk.guest_exposure_sites, risk.GUEST_EXPOSURE_SITES_SQL),
    ("scan_run_changes", risk.scan_run_changes, risk.SCAN_RUN_CHANGES_SQL),
    ("label_policy_standard", policy.label_policy_standard, policy.LABEL_POLICY_STANDARD_SQL),
    ("label_policy_strict", policy.label_policy_strict, policy.LABEL_POLICY_STRICT_SQL),
    ("policy_label_comparison", policy.policy_label_comparison,
     policy.POLICY_LABEL_COMPARISON_SQL),
    ("policy_assistant_scope", policy.policy_assistant_scope, policy.POLICY_ASSISTANT_SCOPE_SQL),
    ("assistant_scope", policy.assistant_scope, policy.ASSISTANT_SCOPE_SQL),
    ("assign_target_labels", policy.assign_target_labels, policy.ASSIGN_TARGET_LABELS_SQL),
    ("reviewed_label_upsert", policy.reviewed_label_upsert, policy.REVIEWED_LABEL_UPSERT_SQL),
    ("required_protections", policy.required_protections, policy.REQUIRED_PROTECTIONS_SQL),
    ("inherit_labels", policy.inherit_labels, policy.INHERIT_LABELS_SQL),
    ("link_revocation_list", sharing_access.link_revocation_list,
     sharing_access.LINK_REVOCATION_LIST_SQL),
    ("restricted_external_sharing", sharing_access.restricted_external_sharing,
     sharing_access.RESTRICTED_EXTERNAL_SHARING_SQL),
    ("site_sharing_profile", sharing_access.site_sharing_profile,
     sharing_access.SITE_SHARING_PROFILE_SQL),
    ("external_domain_exposure", sharing_access.external_domain_exposure,
     sharing_access.EXTERNAL_DOMAIN_EXPOSURE_SQL),
    ("confidential_access_grants", sharing_access.confidential_access_grants,
     sharing_access.CONFIDENTIAL_ACCESS_GRANTS_SQL),
    ("confidential_access_department", sharing_access.confidential_access_department,
     sharing_access.CONFIDENTIAL_ACCESS_DEPARTMENT_SQL),
    ("department_readiness", sharing_access.department_readiness,
     sharing_access.DEPARTMENT_READINESS_SQL),
    ("user_confidential_exposure", sharing_access.user_confidential_exposure,
     sharing_access.USER_CONFIDENTIAL_EXPOSURE_SQL),
    ("grants_to_inactive_accounts", sharing_access.grants_to_inactive_accounts,
     sharing_access.GRANTS_TO_INACTIVE_ACCOUNTS_SQL),
    ("document_auto_labelling", documents.document_auto_labelling,
     documents.DOCUMENT_AUTO_LABELLING_SQL),
    ("document_label_distribution", documents.document_label_distribution,
     documents.DOCUMENT_LABEL_DISTRIBUTION_SQL),
    ("site_document_label_gap", documents.site_document_label_gap,
     documents.SITE_DOCUMENT_LABEL_GAP_SQL),
    ("exact_duplicate_documents", documents.exact_duplicate_documents,
     documents.EXACT_DUPLICATE_DOCUMENTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, folder, name, job, sql):
    data_dir = os.path.join(data_root(), folder)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)
