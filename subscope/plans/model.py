"""Churn propensity: each renewing customer's chance of being lost.

Features come from the clean renewals joined to one aggregated row of
supplemental attributes per customer (partial aggregation absorbs a
customer with very many client rows). Lost is 1 and Won is 0; other
outcomes are scored but not used for fitting. A fifth of the labelled
customers, chosen by a hash of the coref (independent of features and
label), is held out of fitting so quality can be measured on it. Band and
company type are free text with any number of values; each value stands for
the loss rate of its training customers, drawn towards the overall rate.

Training and scoring run in Spark ML, distributed over the partitions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscope import rules
from subscope.functions.columns import completed_years
from subscope.operators.joins import broadcast_if_small

HOLD_OUT_BUCKETS = 5
HOLD_OUT_SALT = "churn-hold-out"
CATEGORICAL = ["band", "companytype"]
NUMERIC = ["employees", "clients", "any_ssip", "tenure_years"]
#: While it fits, the forest keeps about 500 bytes of each customer, mostly its weight in every tree.
ROWS_PER_TASK = 100_000


def churn_features(renewals: DataFrame, supplemental: DataFrame) -> DataFrame:
    """One row per clean renewal coref: features, label (NULL if unlabelled), hold-out flag."""
    supp = supplemental.groupBy("coref").agg(
        F.max(F.coalesce(F.col("ssipmember") == F.lit("Y"), F.lit(False)).cast("double")).alias("any_ssip"),
        F.min("companytype").alias("companytype"),
        F.min("registrationdate").alias("_first_registration"))
    j = renewals.join(supp, "coref", "left")
    outcome = F.col("prospectoutcome")
    label = F.when(outcome == F.lit(rules.LOST), F.lit(1.0)).when(outcome == F.lit(rules.WON), F.lit(0.0))
    held = F.pmod(F.xxhash64(F.col("coref"), F.lit(HOLD_OUT_SALT)), F.lit(HOLD_OUT_BUCKETS)) == 0
    return j.select(
        "coref",
        *[F.coalesce(F.col(c), F.lit("(missing)")).alias(c) for c in CATEGORICAL],
        F.col("employees").cast("double").alias("employees"),
        F.col("clients").cast("double").alias("clients"),
        F.col("any_ssip"),
        completed_years("_first_registration", "renewaldate").cast("double").alias("tenure_years"),
        label.alias("label"),
        (label.isNotNull() & held).alias("held_out"),
    )


def churn_pipeline() -> Pipeline:
    imputer = Imputer(inputCols=NUMERIC, outputCols=[f"{c}_filled" for c in NUMERIC], strategy="median")
    assembler = VectorAssembler(
        inputCols=[f"{c}_rate" for c in CATEGORICAL] + [f"{c}_filled" for c in NUMERIC] +
        [f"{c}_missing" for c in NUMERIC],
        outputCol="features")
    # A forest of shallow trees: robust on small samples, trained tree by tree
    # across the partitions, and scored in one pass.
    model = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=100, maxDepth=6, seed=7)
    return Pipeline(stages=[imputer, assembler, model])


def _with_missing_flags(df: DataFrame) -> DataFrame:
    return df.withColumns({f"{c}_missing": F.col(c).isNull().cast("double") for c in NUMERIC})


def with_loss_rates(features: DataFrame, weight: int = 20) -> DataFrame:
    """Add each categorical value's loss rate among training customers.

    The overall rate counts like ``weight`` further customers, and alone for
    a value that no training customer has. The rates go to the customers, as
    most customers share a few values.
    """
    train = features.where(F.col("label").isNotNull() & ~F.col("held_out"))
    overall = train.agg(F.coalesce(F.avg("label"), F.lit(0.5))).first()[0]
    for c in CATEGORICAL:
        rates = train.groupBy(F.col(c).alias("_value")).agg(
            ((F.sum("label") + weight * overall) / (F.count("label") + weight)).alias(f"{c}_rate"))
        features = features.join(broadcast_if_small(rates), features[c] == rates["_value"], "left").drop("_value").fillna({f"{c}_rate": overall})
    return features


def dealt_evenly(features: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """The same customers, in parts of about ``rows_per_task`` where there are more than that."""
    parts = -(-features.count() // rows_per_task)
    return features.repartition(parts, "coref") if parts > 1 else features


def fit_churn_model(features: DataFrame) -> PipelineModel:
    train = _with_missing_flags(features.where(F.col("label").isNotNull() & ~F.col("held_out")))
    return churn_pipeline().fit(train)


def churn_propensity(renewals: DataFrame, supplemental: DataFrame) -> DataFrame:
    """coref, churn_probability in [0, 1] and held_out for every clean renewal."""
    features = dealt_evenly(with_loss_rates(churn_features(renewals, supplemental).cache())).cache()
    model = fit_churn_model(features)
    scored = model.transform(_with_missing_flags(features))
    return scored.select("coref", vector_to_array("probability")[1].alias("churn_probability"),
                         "held_out")
