"""Shared inputs of the jobs: each reads its tables from a data folder by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from govlens.operators.licensing import clean_licenses
from govlens.operators.sites import clean_sites
from govlens.session import job_output_dir
from govlens.sources import load, read_written, write_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return load(spark, data_dir, name)


def cleaned_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, labelled sites from the site inventory export."""
    return clean_sites(table(spark, data_dir, "site_inventory"))


def cleaned_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_licenses(table(spark, data_dir, "license_assignments"))


def write_report(spark: SparkSession, df: DataFrame, job: str,
                 output_dir: str | None = None, name: str = "report") -> DataFrame:
    """Write a job's result table and return a reader of the written table."""
    path = f"{job_output_dir(spark, job, output_dir)}/{name}"
    write_table(df, path)
    return read_written(spark, path)
