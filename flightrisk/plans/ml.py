"""Severity prediction for incidents reported without a severity label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightrisk.functions.risk import SEVERITY_BUCKETS, zero_if_null
from flightrisk.llm.scratch import Scratch
from flightrisk.plans.text import words

CATEGORICAL = ["EventType", "PhaseOfFlight", "AircraftDamageLevel", "WeatherCondition"]
TEXT_FEATURES = 1 << 8
SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"


def _features(incidents: DataFrame) -> DataFrame:
    """The measures of each incident, with the words of its narrative as hashed counts in ``tf``."""
    from pyspark.ml.feature import HashingTF

    inj, fat = F.col("InjuriesCount"), F.col("FatalitiesCount")
    measures = incidents.select(
        "IncidentId", "SeverityLevel",
        *[F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in CATEGORICAL],
        zero_if_null(inj).cast("double").alias("injuries"),
        zero_if_null(fat).cast("double").alias("fatalities"),
        (zero_if_null(inj) > 0).cast("double").alias("any_injury"),
        (zero_if_null(fat) > 0).cast("double").alias("any_fatality"),
        words(F.coalesce(F.col("Narrative"), F.lit(""))).alias("tokens"))
    return HashingTF(inputCol="tokens", outputCol="tf", numFeatures=TEXT_FEATURES).transform(measures).drop("tokens")


def severity_pipeline(reg: float = 0.3):
    """Categorical one-hots, casualty measures and hashed narrative terms -> logistic regression."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import IDF, OneHotEncoder, StringIndexer, VectorAssembler

    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep")
                for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                            outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep")
    idf = IDF(inputCol="tf", outputCol="tfidf")
    label = StringIndexer(inputCol="SeverityLevel", outputCol="label")
    assembler = VectorAssembler(outputCol="features", inputCols=[
        *[f"{c}_oh" for c in CATEGORICAL], "injuries", "fatalities", "any_injury",
        "any_fatality", "tfidf"])
    lr = LogisticRegression(maxIter=60, regParam=reg, elasticNetParam=0.0,
                            family="multinomial")
    return Pipeline(stages=[*indexers, encoder, idf, label, assembler, lr])


def labelled(incidents: DataFrame) -> DataFrame:
    return incidents.where(F.col("SeverityLevel").isin(SEVERITY_BUCKETS))


def train_severity_model(incidents: DataFrame):
    """The fitted pipeline.

    Fitting reads the features many times over, so they are stored first.  In memory, where Spark
    holds them meanwhile, they take much more room than in files, hence the small splits.
    """
    spark = incidents.sparkSession
    features = Scratch(spark, "severity").keep(_features(labelled(incidents)), "features")
    usual = spark.conf.get(SPLIT_SETTING)
    spark.conf.set(SPLIT_SETTING, "16m")
    try:
        return severity_pipeline().fit(features)
    finally:
        spark.conf.set(SPLIT_SETTING, usual)


def predict(model, incidents: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array
    labels = model.stages[-3].labels
    scored = model.transform(_features(incidents).withColumn("SeverityLevel", F.lit(None).cast("string")))
    prob = vector_to_array("probability")
    return scored.select(
        "IncidentId",
        F.element_at(F.array(*[F.lit(x) for x in labels]),
                     F.col("prediction").cast("int") + 1).alias("PredictedSeverity"),
        F.array_max(prob).alias("Confidence"))


def severity_classifier(incidents: DataFrame) -> DataFrame:
    """Predicted severity for incidents whose severity is missing or UNKNOWN.

    Trained on incidents labelled LOW, MEDIUM, HIGH or CRITICAL; other labels
    (such as SEVERE) are neither used for training nor predicted over.
    """
    model = train_severity_model(incidents)
    missing = incidents.where(F.col("SeverityLevel").isNull()
                              | (F.col("SeverityLevel") == "UNKNOWN"))
    return predict(model, missing)


def held_out_scores(incidents: DataFrame, test_fraction: float = 0.2, seed: int = 5) -> dict:
    """Held-out accuracy and log-loss of the model against the training class priors.

    The split is by a hash of the incident id, so it is repeatable.
    """
    from pyspark.ml.functions import vector_to_array
    data = labelled(incidents)
    bucket = F.abs(F.xxhash64("IncidentId", F.lit(seed))) % 1000
    train = data.where(bucket >= int(test_fraction * 1000))
    test = data.where(bucket < int(test_fraction * 1000))
    model = train_severity_model(train)
    labels = model.stages[-3].labels
    scored = model.transform(_features(test))
    truth = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col("SeverityLevel"))
    p_true = F.element_at(vector_to_array("probability"), truth.cast("int"))
    predicted = F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int") + 1)
    stats = scored.agg(F.avg((predicted == F.col("SeverityLevel")).cast("double")).alias("acc"),
                       F.avg(-F.log(F.greatest(p_true, F.lit(1e-12)))).alias("loss")).first()
    priors = {r[0]: r[1] for r in train.groupBy("SeverityLevel").count().collect()}
    total = sum(priors.values())
    majority = max(priors, key=priors.get)
    test_counts = {r[0]: r[1] for r in test.groupBy("SeverityLevel").count().collect()}
    n = sum(test_counts.values())
    import math
    prior_loss = sum(-c * math.log(priors.get(k, 0.5) / total) for k, c in test_counts.items()) / n
    return {"accuracy": stats["acc"], "majority_accuracy": test_counts.get(majority, 0) / n,
            "log_loss": stats["loss"], "prior_log_loss": prior_loss}
