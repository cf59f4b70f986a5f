"""Delivered CSV files and documents, with literal expected rows. All contents are made up."""

from __future__ import annotations

from collections import Counter

import pytest

from govlens.operators.sites import clean_sites
from govlens.plans import deliveries
from govlens.schemas import PII_DETECTIONS, SITE_INVENTORY
from govlens.sources import read_documents, read_table
from govlens.sources.tables import MissingColumnsError

FILES = {
    # Reordered, padded headers; a quoted line break and doubled quotes; no last line break.
    "one/site_inventory.csv": ' site_name ,site_id,current_label,has_anonymous_links,sharing_exposure\r\n'
                              '"Plans, ""draft""\r\nroom",S-1,Internal,Yes,Everyone\r\n'
                              'N/A,S-2,Public,No,\r\n\r\nPayroll,S-3,,No,Team\r\nall,TOTAL,Public,No,x',
    "one/pii_detections.csv": "site_id,detection_type,match_count\nS-1,SIN,12\nS-1,SIN,12\nS-2,SIN,many\nS-3,SIN,4\nS-1,Card,0\n",
    # The same site id in another delivery is another site.
    "two/site_inventory.csv": "site_id,site_name,current_label,has_anonymous_links\nS-1,Elsewhere,Public,No\n",
    "two/pii_detections.csv": "site_id,detection_type,match_count\nS-1,Card,7\n,Card,7\n",
    "three/site_inventory.csv": "site_id,Site_Name,current_label,has_anonymous_links\nS-1,x,Public,No\n",
    "three/pii_detections.csv": "",
    "four/documents/a+b 1%20#é.txt": "The VENDOR contract",
    "four/documents/.hidden": "",
    "four/documents/old/deep.txt": "audit",
    "loose.txt": "no folder",
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("delivered")
    rows = [(path, None, text) for path, text in FILES.items()]
    spark.createDataFrame(rows, "path string, received_at timestamp, content string").write.parquet(
        str(folder / "delivered_files.parquet"))
    return str(folder)


def test_exposure_from_csv_exports(spark, data_dir, tmp_path):
    rows = deliveries.csv_exposure_report(spark, data_dir, str(tmp_path)).collect()
    assert Counter(map(tuple, rows)) == Counter([
        ("one", "S-1", 'Plans, "draft"\r\nroom', "Internal", "SIN", 12, "Everyone"),
        ("one", "S-2", None, "Public", "SIN", 5000, None),
        ("two", "S-1", "Elsewhere", "Public", "Card", 7, "No"),
    ])
    assert {r.folder for r in spark.read.parquet(str(tmp_path / "rejected")).collect()} == {"three", "four"}


def test_missing_files_and_columns(spark, data_dir):
    assert {tuple(r) for r in deliveries.rejected_deliveries(spark, data_dir).collect()} == {
        ("three", "site_inventory.csv", "site_name"), ("three", "pii_detections.csv", "site_id"),
        ("three", "pii_detections.csv", "detection_type"), ("three", "pii_detections.csv", "match_count"),
        ("four", "site_inventory.csv", None), ("four", "pii_detections.csv", None)}


def test_document_labels_keep_exact_names(spark, data_dir):
    rows = {(r.folder, r.file_name): r.label for r in deliveries.folder_document_labels(spark, data_dir).collect()}
    assert rows == {("four", "a+b 1%20#é.txt"): "Confidential", ("four", ".hidden"): "Internal"}


def test_csv_export_with_line_breaks_in_quotes(spark, tmp_path):
    file = tmp_path / "site_inventory.csv"
    file.write_text(' site_id ,site_name,owner,item_count,current_label,has_anonymous_links,external_guests,last_modified\n'
                    'S-1,"two\nlines",a@b.example,3,Public,Yes,N/A,2025-01-02\n')
    row = read_table(spark, str(file), SITE_INVENTORY, multi_line=True).collect()
    assert [tuple(r) for r in row] == [("S-1", "two\nlines", "a@b.example", 3, "Public", "Yes", None, "2025-01-02")]
    with pytest.raises(MissingColumnsError, match="detection_type"):
        read_table(spark, str(file), PII_DETECTIONS)


def test_document_folder_keeps_plus_signs(spark, tmp_path):
    (tmp_path / "a+b 1.txt").write_text("text")
    assert [r.file_name for r in read_documents(spark, str(tmp_path)).collect()] == ["a+b 1.txt"]


def test_sharing_exposure_survives_cleaning(spark):
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SITE_INVENTORY.fields) + ", sharing_exposure string"
    sites = spark.createDataFrame([("S-1", "n", "o", 1, "Public", "No", 0, "2025-01-01", "Everyone")], schema)
    assert clean_sites(sites).first().sharing_exposure == "Everyone"
