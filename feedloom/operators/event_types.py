"""Fill missing alert event types with a multinomial naive Bayes model trained on Spark.

Features are the words of the alert text and the client's own event type
(its label before the first ``_``, such as ``HAIL`` in ``HAIL_WARNING``). The
model is a table of per-class word counts built with ``groupBy``; scoring
joins each unlabeled polygon's words to that table and keeps the best class.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.operators.alerts import normalized_event_type

#: Laplace smoothing added to every word count.
SMOOTHING = 1.0

#: Weight of the client event type feature relative to one text word.
CLIENT_TYPE_WEIGHT = 5

#: Upper bound on event classes scored per object.
MAX_CLASSES = 1000


def features(polys: DataFrame) -> DataFrame:
    """``(object_id, alert_id, label, token, weight)``: words of TEXT plus the client type token."""
    base = polys.select(
        F.col("OBJECTID").alias("object_id"),
        F.col("ALERT_ID").alias("alert_id"),
        F.col("CLIENT_EVENT_TYPE").alias("client_event_type"),
        normalized_event_type(F.col("EVENT_TYPE")).alias("label"),
        F.lower(F.coalesce(F.col("TEXT"), F.lit(""))).alias("text"),
    )
    words = F.filter(F.split("text", r"[^\p{L}\p{N}]+"), lambda w: F.length(w) > 1)
    client = F.when(
        F.col("client_event_type").isNotNull(),
        F.array(F.concat(F.lit("client:"), F.upper(F.substring_index("client_event_type", "_", 1)))),
    ).otherwise(F.array().cast("array<string>"))
    tokens = base.select(
        "object_id",
        "alert_id",
        "client_event_type",
        "label",
        F.inline(
            F.concat(
                F.transform(words, lambda w: F.struct(w.alias("token"), F.lit(1).alias("weight"))),
                F.transform(client, lambda w: F.struct(w.alias("token"), F.lit(CLIENT_TYPE_WEIGHT).alias("weight"))),
            )
        ),
    )
    return tokens


def is_unlabeled(label: Column) -> Column:
    return label.isNull() | (label == "")


def train(feats: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Class priors ``(label, log_prior)`` and word likelihoods ``(label, token, log_p)``."""
    labeled = feats.where(~is_unlabeled(F.col("label")))
    docs = labeled.select("object_id", "label").distinct()
    priors = docs.groupBy("label").agg(F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy(F.lit(1)))
    priors = priors.select("label", F.log(F.col("n") / total).alias("log_prior"))
    counts = labeled.groupBy("label", "token").agg(F.sum("weight").alias("c"))
    vocab = counts.select("token").distinct().count()
    per_class = counts.groupBy("label").agg(F.sum("c").alias("class_total"))
    likelihood = counts.join(per_class, "label").select(
        "label",
        "token",
        F.log((F.col("c") + SMOOTHING) / (F.col("class_total") + SMOOTHING * vocab)).alias("log_p"),
    )
    unseen = per_class.select(
        "label", F.log(F.lit(SMOOTHING) / (F.col("class_total") + SMOOTHING * vocab)).alias("log_unseen")
    )
    return priors.join(unseen, "label"), likelihood


def score(feats: DataFrame, priors: DataFrame, likelihood: DataFrame) -> DataFrame:
    """Per object: the most probable class and its posterior probability."""
    tokens = feats.groupBy("object_id", "token").agg(F.sum("weight").alias("w"))
    hits = tokens.join(likelihood, "token").groupBy("object_id", "label").agg(
        F.sum(F.col("w") * F.col("log_p")).alias("seen"), F.sum("w").alias("w_seen")
    )
    sizes = tokens.groupBy("object_id").agg(F.sum("w").alias("w_all"))
    # Every object is scored against every class. Classes are few (a handful of
    # event types, checked), so they travel as a literal array and are exploded
    # per object instead of being joined.
    classes = priors.limit(MAX_CLASSES + 1).collect()
    if len(classes) > MAX_CLASSES:
        raise ValueError(f"more than {MAX_CLASSES} event classes")
    if not classes:
        return sizes.select("object_id", F.lit(None).cast("string").alias("predicted"),
                            F.lit(None).cast("double").alias("probability"))
    class_array = F.array(*[
        F.struct(F.lit(r["label"]).alias("label"), F.lit(r["log_prior"]).alias("log_prior"),
                 F.lit(r["log_unseen"]).alias("log_unseen"))
        for r in classes
    ])
    grid = sizes.select("object_id", "w_all", F.inline(class_array))
    scored = grid.join(hits, ["object_id", "label"], "left").select(
        "object_id",
        "label",
        (
            F.col("log_prior")
            + F.coalesce("seen", F.lit(0.0))
            + (F.col("w_all") - F.coalesce("w_seen", F.lit(0))) * F.col("log_unseen")
        ).alias("log_post"),
    )
    best = scored.groupBy("object_id").agg(
        F.max_by("label", "log_post").alias("predicted"),
        F.max("log_post").alias("best"),
        F.collect_list("log_post").alias("all"),
    )
    prob = 1.0 / F.aggregate("all", F.lit(0.0), lambda acc, x: acc + F.exp(x - F.col("best")))
    return best.select("object_id", "predicted", prob.alias("probability"))


def fill_event_types(polys: DataFrame) -> DataFrame:
    """Polygons with a missing or blank event type and the predicted one."""
    feats = features(polys)
    priors, likelihood = train(feats)
    targets = polys.where(is_unlabeled(normalized_event_type(F.col("EVENT_TYPE")))).select(
        F.col("OBJECTID").alias("object_id"),
        F.col("ALERT_ID").alias("alert_id"),
        F.col("CLIENT_EVENT_TYPE").alias("client_event_type"),
    ).distinct()
    unl = feats.where(is_unlabeled(F.col("label")))
    preds = score(unl, priors, likelihood)
    return targets.join(preds, "object_id", "left").select(
        F.col("object_id").try_cast("bigint").alias("object_id"),
        "alert_id",
        "client_event_type",
        F.coalesce("predicted", F.lit(None).cast("string")).alias("predicted_event_type"),
        "probability",
    )
