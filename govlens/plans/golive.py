"""Jobs for going live with the assistant, over the exports of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govlens.functions import document_rule
from govlens.operators import golive, secrets
from govlens.operators.labeling import counted_findings
from govlens.operators.passages import copied_passages
from govlens.operators.sharing import link_revocation_list
from govlens.plans.common import cleaned_licenses, cleaned_sites, table, write_report
from govlens.session import job_output_dir


def golive_action_plan(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every site's label, protections and scope at go-live.

    Writes the plan and, beside it, the raised labels, the links to revoke and the list of
    Restricted sites that the assistant must not read.
    """
    folder = job_output_dir(spark, "golive_action_plan", output_dir)
    links = table(spark, data_dir, "sharing_links")
    plan = write_report(spark, golive.action_plan(
        cleaned_sites(spark, data_dir), counted_findings(table(spark, data_dir, "pii_detections")),
        table(spark, data_dir, "doc_texts"), links, table(spark, data_dir, "protection_controls")),
        "golive_action_plan", folder, "plan")
    write_report(spark, plan.where("policy_label != new_label").select("site_id", "policy_label"),
                 "golive_action_plan", folder, "raised_labels")
    revoked = link_revocation_list(links, plan.selectExpr("site_id", "policy_label as new_label"))
    write_report(spark, revoked.where("action = 'revoke'"), "golive_action_plan", folder, "links_to_revoke")
    write_report(spark, plan.where("policy_label = 'Restricted'").select("site_id"),
                 "golive_action_plan", folder, "blocklist")
    return plan


def assistant_document_index(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Whether the assistant may index each document; writes the index without excluded ones."""
    folder = job_output_dir(spark, "assistant_document_index", output_dir)
    decided = write_report(spark, golive.assistant_document_index(
        table(spark, data_dir, "doc_texts"), cleaned_sites(spark, data_dir), cleaned_licenses(spark, data_dir),
        table(spark, data_dir, "access_grants")), "assistant_document_index", folder, "decisions")
    write_report(spark, decided.where("scope != 'excluded'"), "assistant_document_index", folder, "index")
    return decided


def pilot_group_selection(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """The pilot group: one in twenty eligible accounts of every department."""
    return golive.pilot_group(cleaned_licenses(spark, data_dir), table(spark, data_dir, "dept_aliases"), seed)


def exposure_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each kind of sensitive finding lay within the assistant's reach."""
    return golive.exposure_duration(cleaned_sites(spark, data_dir), table(spark, data_dir, "pii_detections"),
                                    table(spark, data_dir, "label_targets"))


def outputs_to_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assistant outputs whose inherited label is too low since a source was raised."""
    return golive.outputs_to_relabel(table(spark, data_dir, "output_lineage"), cleaned_sites(spark, data_dir),
                                     table(spark, data_dir, "label_targets"))


def secret_rotation_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every random-looking key in the documents, by its hash, with the places it must be removed from."""
    docs = table(spark, data_dir, "doc_texts").select(
        "doc_id", "site_id", "modified_at", document_rule("text")["label"].alias("document_label"),
        secrets.key_hashes(F.col("text")).alias("keys")).where(F.size("keys") > 0)
    return secrets.secret_rotation_list(golive.with_document_scope(docs, cleaned_sites(spark, data_dir)))


def copied_protected_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents open to the assistant that repeat passages of protected documents."""
    docs = table(spark, data_dir, "doc_texts").select(
        "doc_id", "site_id", "text", document_rule("text")["label"].alias("document_label"))
    scoped = golive.with_document_scope(docs, cleaned_sites(spark, data_dir))
    return copied_passages(scoped.where("scope = 'open'"), scoped.where("scope != 'open'"))
