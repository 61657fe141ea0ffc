"""Fraud pattern clusters: group senders by how they transact and how risky it looks.

Each customer is described by transaction volume, fraud share, typical amount, how often
the account is emptied and the mean risk score; the features are standardised and
clustered with Spark ML's distributed k-means (k-means|| initialisation, fixed seed). The model
learns from a bounded share of the customers, picked and laid out by their ids, and patterns are
numbered from the least risky centre up, so a customer's pattern does not depend on how the
table is partitioned.
Every customer gets a pattern id plus the pattern's size, fraud rate and mean score, so
analysts can read what each pattern stands for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.numeric import pct_of_counts

PATTERN_FEATURES = ["log_transactions", "fraud_share", "log_average_amount", "drain_share", "score_level"]


#: About how many customers the centres are learned from, and the partitions that they are dealt to.
LEARNED_FROM, LEARNED_IN = 500_000, 16


def customer_pattern_features(cust: DataFrame) -> DataFrame:
    n = F.col("total_transactions").cast("double")
    return cust.select(
        "customer_id",
        F.log1p(n).alias("log_transactions"),
        (F.col("fraud_transactions") / n).alias("fraud_share"),
        F.log1p(F.greatest(F.col("average_amount").cast("double"), F.lit(0.0))).alias("log_average_amount"),
        (F.col("account_drained_count") / n).alias("drain_share"),
        (F.col("average_risk_score").cast("double") / 100.0).alias("score_level"),
        "fraud_transactions",
        "average_risk_score",
    )


def fit_pattern_model(features: DataFrame, k: int = 5, seed: int = 7, max_iter: int = 40):
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=PATTERN_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=True, withStd=True),
        KMeans(featuresCol="_scaled", predictionCol="_cluster", k=k, seed=seed, maxIter=max_iter),
    ])
    share = LEARNED_FROM / max(features.count(), 1)
    picked = features if share >= 1 else features.filter(F.pmod(F.xxhash64("customer_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    return pipeline.fit(picked.repartition(LEARNED_IN, "customer_id").sortWithinPartitions("customer_id"))


def pattern_numbers(model) -> Column:
    """The number of a row's pattern, given the model's own in ``_cluster``."""
    centres = [tuple(reversed(centre.tolist())) for centre in model.stages[-1].clusterCenters()]
    ranks = [sorted(centres).index(centre) for centre in centres]
    return F.get(F.array(*map(F.lit, ranks)), F.col("_cluster"))


def fraud_pattern_clusters(cust: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Per customer: ``pattern_id`` and the pattern's size, fraud rate and mean score."""
    # k-means passes over the features many times: materialise them once in the shared
    # checkpoint folder instead of recomputing the customer summary on every pass.
    features = customer_pattern_features(cust).checkpoint(eager=True)
    model = fit_pattern_model(features, k=k, seed=seed)
    assigned = model.transform(features).select(
        "customer_id", pattern_numbers(model).cast("int").alias("pattern_id"), *PATTERN_FEATURES,
        "fraud_transactions", "average_risk_score")
    profile = assigned.groupBy("pattern_id").agg(
        F.count(F.lit(1)).alias("pattern_size"),
        F.round(F.avg((F.col("fraud_transactions") > 0).cast("double")) * 100, 2).alias("pattern_fraud_rate"),
        F.round(F.avg("average_risk_score"), 2).alias("pattern_mean_risk_score"),
    )
    return assigned.join(F.broadcast(profile), "pattern_id").select(  # one row a pattern
        "customer_id", "pattern_id", "pattern_size", "pattern_fraud_rate", "pattern_mean_risk_score",
        *PATTERN_FEATURES)


def fraud_pattern_profiles(fact: DataFrame, cust: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """One row per pattern: its customers, their transactions and frauds, and the means of the
    transactions' features. Each customer's transactions are summed before the join, so a very
    active sender is one row there."""
    columns = ["amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest", "risk_score", "account_drained"]
    value = {c: F.col(c).cast("int") if c == "account_drained" else F.col(c) for c in columns}
    sums = fact.groupBy(F.col("sender_account").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("is_fraud").alias("frauds"),
        *[F.sum(v).cast("decimal(30,2)").alias(f"sum_{c}") for c, v in value.items()])
    patterns = fraud_pattern_clusters(cust, k, seed).select("customer_id", "pattern_id")
    total = sums.join(patterns, "customer_id").groupBy("pattern_id").agg(
        F.count(F.lit(1)).alias("members"), F.sum("rows").alias("total_transactions"), F.sum("frauds").alias("fraud_transactions"),
        *[F.sum(f"sum_{c}").alias(f"sum_{c}") for c in columns])
    return total.select("pattern_id", "members", "total_transactions", "fraud_transactions",
                        pct_of_counts("fraud_transactions", "total_transactions").alias("fraud_percentage"),
                        *[(F.col(f"sum_{c}").cast("double") / F.col("total_transactions")).alias(f"mean_{c}") for c in columns])
