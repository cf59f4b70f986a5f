"""Learn the labels that reviewers gave sites, and predict them for sites without a review.

Reviewers went by a site's name, its findings and its links. Features are built with
DataFrame aggregations (one row per site) and Spark ML transformers: the words of the name
and each two neighbouring ones, hashed into a fixed-width vector; sums of finding counts,
per type and in all; links by type, guests, the anonymous flag and the site's current tier.
A multinomial logistic regression learns from the sites with a valid review. Its
regularisation is the one that does best on a quarter of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlens.functions import tier_rank
from govlens.operators.detections import dedup_findings
from govlens.operators.labeling import review_labels
from govlens.operators.sharing import link_counts
from govlens.session import staged

DETECTION_TYPES = ("SIN", "PII_bundle", "CreditCard", "BudgetPattern", "APIKey_Secret",
                   "Privileged_keyword", "Audit_finding", "Security_sensitive")
NAME_FEATURES = 1 << 12
LINK_COUNTS = ["anonymous_links", "company_links", "specific_links", "external_domains"]


def site_features(sites: DataFrame, detections: DataFrame, links: DataFrame) -> DataFrame:
    """One row per site id with the model's raw feature columns.

    Of an id that is listed repeatedly, the row with the highest label counts, then the
    last in the order of names, guests and flags.
    """
    positive = dedup_findings(detections).filter(F.col("match_count_clean") > 0)
    per_type = positive.groupBy("site_id").agg(
        *[F.sum(F.when(F.col("detection_type") == t, F.col("match_count_clean"))).alias(f"f_{t}") for t in DETECTION_TYPES],
        F.sum("match_count_clean").alias("f_all"))
    base = (sites.groupBy("site_id").agg(F.max(F.struct(
        tier_rank("new_label").alias("rank"), "site_name", "external_guests", "has_anonymous_links", "new_label")).alias("row"))
            .select("site_id", "row.*"))
    joined = base.join(per_type, "site_id", "left").join(link_counts(links), "site_id", "left")
    numeric = [*(c for c in per_type.columns if c != "site_id"), *LINK_COUNTS, "external_guests"]
    flag = F.lower(F.coalesce(F.col("has_anonymous_links"), F.lit("")))
    return joined.select(
        "site_id", "new_label", F.coalesce("site_name", F.lit("")).alias("name_text"),
        *[F.log1p(F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(0)).cast("double")).alias(c) for c in numeric],
        *[(F.coalesce(F.col(c), F.lit(0)) > 0).cast("double").alias(f"any_{c}") for c in LINK_COUNTS],
        flag.isin("yes", "y").cast("double").alias("anonymous_flag"),
        *[(F.col("rank") == r).cast("double").alias(f"tier_{r}") for r in range(5)])


def feature_pipeline(features: DataFrame) -> PipelineModel:
    """The vector of each feature row. Only stateless transformers, so fitting reads no data."""
    numeric = [c for c in features.columns if c not in ("site_id", "new_label", "name_text", "target_label")]
    return Pipeline(stages=[
        RegexTokenizer(inputCol="name_text", outputCol="_words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        NGram(n=2, inputCol="_words", outputCol="_pairs"),
        HashingTF(inputCol="_words", outputCol="_word_tf", numFeatures=NAME_FEATURES, binary=True),
        HashingTF(inputCol="_pairs", outputCol="_pair_tf", numFeatures=NAME_FEATURES, binary=True),
        VectorAssembler(inputCols=["_word_tf", "_pair_tf", *numeric], outputCol="features"),
    ]).fit(features)


@dataclass
class LabelModel:
    features: PipelineModel
    labels: list[str]
    classifier: LogisticRegressionModel


def training_rows(features: DataFrame, reviews: DataFrame) -> DataFrame:
    """Feature rows of sites with a valid review, with the latest one's label."""
    return features.join(review_labels(reviews), "site_id")


def fit_label_model(training: DataFrame, reg_params=(0.001, 0.01, 0.1), max_iter: int = 40) -> LabelModel:
    """Fit the regression on rows with a ``target_label``.

    The vectors are written once, so the fits read neither exports nor names again.
    """
    prep = feature_pipeline(training)
    vectors = staged(prep.transform(training).select("features", "target_label"), "label_vectors")
    indexer = StringIndexer(inputCol="target_label", outputCol="label").fit(vectors)
    rows = indexer.transform(vectors).select("features", "label")
    estimator = LogisticRegression(maxIter=max_iter, family="multinomial")
    search = TrainValidationSplit(
        estimator=estimator, estimatorParamMaps=ParamGridBuilder().addGrid(estimator.regParam, list(reg_params)).build(),
        evaluator=MulticlassClassificationEvaluator(metricName="accuracy"), trainRatio=0.75, seed=7, parallelism=len(reg_params))
    return LabelModel(prep, list(indexer.labels), search.fit(rows).bestModel)


def predict_labels(model: LabelModel, features: DataFrame) -> DataFrame:
    """(site_id, new_label, predicted_label, confidence) for every feature row."""
    scored = model.classifier.transform(model.features.transform(features))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=model.labels)
    return to_label.transform(scored).select(
        "site_id", "new_label", "predicted_label", F.array_max(vector_to_array("probability")).alias("confidence"))


def site_label_classifier(sites: DataFrame, detections: DataFrame, links: DataFrame, reviews: DataFrame) -> DataFrame:
    """Predicted label for every cleaned site, beside its review if it has a valid one."""
    # Training and prediction both read this table, so findings are reduced once.
    features = staged(site_features(sites, detections, links), "site_features")
    predicted = predict_labels(fit_label_model(training_rows(features, reviews)), features)
    return predicted.join(review_labels(reviews), "site_id", "left").select(
        "site_id", "new_label", "predicted_label", "confidence",
        F.col("target_label").isNotNull().alias("reviewed"), "target_label")
