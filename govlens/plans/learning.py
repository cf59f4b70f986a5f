"""Jobs that propose and change nothing: predicted site labels and department aliases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from govlens.operators import classifier
from govlens.operators.aliases import suggest_aliases
from govlens.plans.common import cleaned_sites, table


def site_label_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted label and confidence for every cleaned site, with the latest valid
    review beside the sites that have one."""
    return classifier.site_label_classifier(cleaned_sites(spark, data_dir),
                                            table(spark, data_dir, "pii_detections"),
                                            table(spark, data_dir, "sharing_links"),
                                            table(spark, data_dir, "site_reviews"))


def department_alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department spellings of accounts and sites that the alias table lacks, each with the
    department it probably means."""
    used = table(spark, data_dir, "license_assignments").select("department").unionAll(
        table(spark, data_dir, "site_departments").select("department"))
    return suggest_aliases(used, table(spark, data_dir, "dept_aliases"))
