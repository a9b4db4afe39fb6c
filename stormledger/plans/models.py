"""Model jobs: train, evaluate and store the four boosted-tree models, and score with them."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger import schemas
from stormledger.functions.scalars import elevated, log_target
from stormledger.operators import climatology as clim
from stormledger.operators import models as ml
from stormledger.operators import risk
from stormledger.operators.lineage import checkpointed
from stormledger.operators.splits import holdout_split, stratified_split
from stormledger.plans import inputs
from stormledger.session import warehouse_root
from stormledger.sources.tables import latest_version

log = logging.getLogger("stormledger")

HEAT_TREES, HEAT_DEPTH = 300, 5
YEAR_TREES, YEAR_DEPTH = 200, 4
DAMAGE_FEATURES = schemas.YEAR_MODEL_FEATURES + ["gdp_current_usd"]


def model_path(spark: SparkSession, name: str) -> str:
    """Where a trained model is stored below the warehouse folder."""
    return os.path.join(warehouse_root(spark), "models", name)


def _fit(train: DataFrame, features: list[str], label: str, trees: int, depth: int, classifier: bool,
         weight_col: str | None = None):
    unknown = ml.features_without_values(train, features)
    return ml.gbt_pipeline(features, label, trees, depth, classifier, weight_col, unknown).fit(train)


def _log_importances(model, features, name):
    top = [(r["feature"], round(r["importance"], 4)) for r in ml.feature_importances(model, features).collect()]
    log.info("%s feature importances: %s", name, top)


def train_heat_anomaly_model(spark: SparkSession, data_dir: str, trees: int = HEAT_TREES,
                             depth: int = HEAT_DEPTH) -> DataFrame:
    """Train the next-day extreme-heat classifier, store it and return held-out metrics."""
    return store_heat_model(inputs.current_weather(spark, data_dir), trees, depth)


def store_heat_model(current: DataFrame, trees: int = HEAT_TREES, depth: int = HEAT_DEPTH) -> DataFrame:
    """Train the extreme-heat classifier on current readings, store it and return held-out metrics.

    Stratified 80/20 split; positives weigh negatives ÷ positives of the
    training rows; metrics are unweighted.
    """
    spark, features = current.sparkSession, schemas.HEAT_MODEL_FEATURES
    label = "is_extreme_heat_day"
    frame = clim.heat_training_frame(current)
    rows = ml.materialise(ml.as_double(stratified_split(frame, ["city", "date"], label), features))
    try:
        train = ml.class_weights(rows.where(~F.col("is_test")), label)
        test = rows.where(F.col("is_test"))
        rate = ml.scalar_row(rows.agg(F.avg(F.col(label).cast("double")).alias("r")))["r"]
        log.info("heat label rate: %s", rate)
        model = _fit(train, features, label, trees, depth, True, "_weight")
        ml.save_model(model, model_path(spark, "heat_anomaly"))
        _log_importances(model, features, "heat")
        return ml.classification_metrics(ml.positive_probability(model, test), label).cache()
    finally:
        rows.unpersist()


def _year_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table, built once for all that a job does with it."""
    return checkpointed(inputs.feature_table(spark, data_dir))


def train_damage_regressor(spark: SparkSession, data_dir: str, trees: int = YEAR_TREES,
                           depth: int = YEAR_DEPTH) -> DataFrame:
    """Train the log-damage regressor on a seeded 80/20 split, store it and return R² and MAE."""
    feats = _year_rows(spark, data_dir).withColumn("target", log_target(F.col("disaster_damage_usd")))
    rows = ml.materialise(ml.as_double(holdout_split(feats, ["city", "year"]), DAMAGE_FEATURES))
    try:
        counts = ml.scalar_row(rows.agg(F.count_if(F.col("disaster_damage_usd") == 0).alias("zero"),
                                        F.count_if(F.col("disaster_damage_usd") > 0).alias("positive")))
        log.info("damage target: %s zero, %s positive", counts["zero"], counts["positive"])
        model = _fit(rows.where(~F.col("is_test")), DAMAGE_FEATURES, "target", trees, depth, False)
        ml.save_model(model, model_path(spark, "damage_regressor"))
        _log_importances(model, DAMAGE_FEATURES, "damage")
        scored = model.transform(rows.where(F.col("is_test")))
        misses = ml.largest_actuals(scored, "target", ["city", "year"]).collect()
        log.info("largest actual damages: %s", [tuple(r) for r in misses])
        return ml.regression_metrics(scored, "target").cache()
    finally:
        rows.unpersist()


def _labelled_years(feats: DataFrame) -> DataFrame:
    labels = risk.label_high_risk_years(feats)
    return feats.join(labels.drop("threshold"), ["city", "year"])


def train_damage_ratio_regressor(spark: SparkSession, data_dir: str, trees: int = YEAR_TREES,
                                 depth: int = YEAR_DEPTH) -> DataFrame:
    """Train the log damage-to-GDP regressor, store it and return R² and MAE."""
    return store_damage_ratio_model(_year_rows(spark, data_dir), trees, depth)


def store_damage_ratio_model(table: DataFrame, trees: int = YEAR_TREES, depth: int = YEAR_DEPTH) -> DataFrame:
    """Train the damage-to-GDP regressor on a feature table, store it and return R² and MAE."""
    spark, features = table.sparkSession, schemas.YEAR_MODEL_FEATURES
    labelled = _labelled_years(table).where(F.col("damage_pct_gdp").isNotNull())
    rows = ml.materialise(ml.as_double(holdout_split(labelled, ["city", "year"]), features))
    try:
        model = _fit(rows.where(~F.col("is_test")), features, "log_damage_pct", trees, depth, False)
        ml.save_model(model, model_path(spark, "damage_ratio_regressor"))
        _log_importances(model, features, "damage ratio")
        scored = model.transform(rows.where(F.col("is_test")))
        top = ml.largest_actuals(scored, "log_damage_pct", ["city", "year"]).collect()
        log.info("largest actual ratios: %s", [tuple(r) for r in top])
        return ml.regression_metrics(scored, "log_damage_pct").cache()
    finally:
        rows.unpersist()


def train_high_risk_classifier(spark: SparkSession, data_dir: str, trees: int = YEAR_TREES,
                               depth: int = YEAR_DEPTH) -> DataFrame:
    """Train the top-quartile damage-year classifier (unweighted), store it and return metrics."""
    return store_high_risk_model(_year_rows(spark, data_dir), trees, depth)


def store_high_risk_model(table: DataFrame, trees: int = YEAR_TREES, depth: int = YEAR_DEPTH) -> DataFrame:
    """Train the top-quartile damage-year classifier on a feature table, store it and return metrics."""
    spark, features = table.sparkSession, schemas.YEAR_MODEL_FEATURES
    label = "is_high_risk_year"
    labelled = _labelled_years(table)
    rows = ml.materialise(ml.as_double(stratified_split(labelled, ["city", "year"], label), features))
    try:
        pos = ml.scalar_row(rows.agg(F.sum(label).alias("p"), F.avg(label).alias("r")))
        log.info("high-risk years: %s positive, rate %s", pos["p"], pos["r"])
        model = _fit(rows.where(~F.col("is_test")), features, label, trees, depth, True)
        ml.save_model(model, model_path(spark, "high_risk_classifier"))
        _log_importances(model, features, "high risk")
        return ml.classification_metrics(ml.positive_probability(model, rows.where(F.col("is_test"))), label).cache()
    finally:
        rows.unpersist()


def _stored(spark: SparkSession, name: str, train):
    """Load a stored model; ``train`` and store it first only when none is stored yet."""
    path = model_path(spark, name)
    if latest_version(spark, path) is None:
        train()
    return ml.load_model(path)


def score_next_day_heat_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that the day after each city's last reading is an extreme-heat day."""
    return next_day_heat_scores(inputs.current_weather(spark, data_dir), inputs.cities(spark, data_dir))


def next_day_heat_scores(current: DataFrame, cities: DataFrame) -> DataFrame:
    """Heat scores of the day after each city's last reading in ``current``, by the stored model."""
    model = _stored(current.sparkSession, "heat_anomaly", lambda: store_heat_model(current))
    feats = ml.as_double(clim.next_day_features(current, cities), schemas.HEAT_MODEL_FEATURES)
    scored = ml.positive_probability(model, feats, "heat_risk_probability")
    return scored.select("city", "target_date", "heat_risk_probability",
                         elevated(F.col("heat_risk_probability")).alias("elevated"))


def model_risk_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities in four quadrants by the stored models' heat and damage scores."""
    return risk.model_risk_quadrants(score_next_day_heat_risk(spark, data_dir), score_latest_year_risk(spark, data_dir))


def city_risk_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Damage and both live risk scores of every city, with the text and badges of the city view."""
    table = _year_rows(spark, data_dir)
    return risk.city_risk_cards(risk.city_summary(table), score_next_day_heat_risk(spark, data_dir), latest_year_scores(table))


def score_latest_year_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each city's most recent year is a high-damage year."""
    return latest_year_scores(_year_rows(spark, data_dir))


def latest_year_scores(table: DataFrame) -> DataFrame:
    """Damage scores of each city's most recent year in a feature table, by the stored model."""
    model = _stored(table.sparkSession, "high_risk_classifier", lambda: store_high_risk_model(table))
    latest = ml.as_double(risk.latest_year_features(table), schemas.YEAR_MODEL_FEATURES)
    scored = ml.positive_probability(model, latest, "high_risk_probability")
    return scored.select("city", "year", "high_risk_probability",
                         elevated(F.col("high_risk_probability")).alias("elevated"))
