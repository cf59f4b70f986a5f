"""The site label classifier, judged on reviews it did not train on."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from govlens.operators import classifier
from govlens.operators.sites import clean_sites
from govlens.plans.learning import site_label_classifier
from govlens.sources import load
from tests.conftest import data_root


def test_predicts_every_site_with_a_tier(spark, odd_dir):
    out = site_label_classifier(spark, odd_dir)
    sites = clean_sites(load(spark, odd_dir, "site_inventory")).select("site_id").distinct()
    assert out.count() == sites.count() == out.select("site_id").distinct().count()
    labels = {r[0] for r in out.select("predicted_label").distinct().collect()}
    assert labels <= {"Public", "Internal", "Confidential", "Restricted"}


def test_held_out_accuracy_is_far_above_the_majority_guess(spark):
    data_dir = os.path.join(data_root(), "sf0.1")
    sites = clean_sites(load(spark, data_dir, "site_inventory"))
    features = classifier.site_features(sites, load(spark, data_dir, "pii_detections"),
                                        load(spark, data_dir, "sharing_links"))
    rows = classifier.training_rows(features, load(spark, data_dir, "site_reviews"))
    held_out = (F.abs(F.xxhash64("site_id")) % 5) == 0
    train, test = rows.filter(~held_out), rows.filter(held_out)
    model = classifier.fit_label_model(train)
    scored = classifier.predict_labels(model, test).join(test.select("site_id", "target_label"), "site_id")
    pairs = [(r["predicted_label"], r["target_label"]) for r in scored.collect()]
    accuracy = sum(p == t for p, t in pairs) / len(pairs)
    majority = Counter(r["target_label"] for r in train.collect()).most_common(1)[0][0]
    baseline = sum(t == majority for _, t in pairs) / len(pairs)
    print(f"accuracy {accuracy:.3f}, majority {baseline:.3f}")
    assert len(pairs) >= 1000
    assert accuracy > baseline + 0.3
