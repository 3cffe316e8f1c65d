"""Post language from text: a character n-gram model trained on labelled posts.

Posts whose ``lang`` is one of the known languages train the model; posts with no
usable label (absent, null or ``und``) get a prediction. The model is a Spark ML
pipeline: a SQL step builds character 1- to 3-grams of the lower-cased text,
feature hashing turns them into a sparse vector, and multinomial naive Bayes
learns per-language n-gram frequencies. Training is one distributed pass
(per-class sums), so it grows with the posts like any aggregation.

Quality is measured by five-fold cross-validation over the labelled posts; folds
are a hash of the post id, so the split is reproducible.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywind.functions import hashing
from tallywind.plans import feed
from tallywind.session import work_path

# Languages the model predicts.
LANGUAGES = ("en", "es", "de", "ja")
NUM_FOLDS = 5
NUM_FEATURES = 1 << 18

# Character 1-, 2- and 3-grams of the lower-cased, space-padded text.
NGRAM_SQL = """
SELECT *, flatten(transform(array(1, 2, 3), n ->
         transform(sequence(1, greatest(char_length(_padded) - n + 1, 1)),
                   i -> substring(_padded, i, n)))) AS grams
FROM (SELECT *, concat(' ', lower(text), ' ') AS _padded FROM __THIS__)
"""


def featurizer() -> PipelineModel:
    """Text to hashed character n-gram counts; nothing in it is learned."""
    return PipelineModel(stages=[
        SQLTransformer(statement=NGRAM_SQL),
        HashingTF(inputCol="grams", outputCol="features", numFeatures=NUM_FEATURES),
    ])


def build_pipeline() -> Pipeline:
    """The learned part: label index and per-language n-gram frequencies."""
    return Pipeline(stages=[
        StringIndexer(inputCol="lang", outputCol="label", stringOrderType="alphabetAsc"),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial",
                   smoothing=0.5),
    ])


def labelled_and_targets(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows = posts.select("post_id", "text", "lang").where(F.col("text").isNotNull())
    labelled = rows.where(F.col("lang").isin(*LANGUAGES))
    targets = rows.where(F.col("lang").isNull() | (F.col("lang") == "und"))
    return labelled, targets


def _predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    indexer = [s for s in model.stages if hasattr(s, "labels")][0]
    scored = model.transform(df.withColumn("lang", F.lit(LANGUAGES[0])))
    back = IndexToString(inputCol="prediction", outputCol="predicted_lang", labels=indexer.labels)
    return back.transform(scored)


def cross_validated_accuracy(labelled: DataFrame, folds: int = NUM_FOLDS) -> float:
    """Share of labelled posts predicted right by a model trained without their fold.

    ``labelled`` carries the ``features`` column already, so each fold only fits the
    label index and the per-class sums.
    """
    with_fold = labelled.withColumn("_fold", hashing.shard_of("post_id", folds))
    correct = total = 0
    for k in range(folds):
        train = with_fold.where(F.col("_fold") != k).drop("_fold")
        test = with_fold.where(F.col("_fold") == k).drop("_fold")
        model = build_pipeline().fit(train)
        pred = _predict(model, test.withColumnRenamed("lang", "_truth"))
        row = pred.agg(F.count_if(F.col("predicted_lang") == F.col("_truth")).alias("ok"),
                       F.count(F.lit(1)).alias("n")).first()
        correct += row["ok"]
        total += row["n"]
    return correct / total if total else float("nan")


def post_language_classifier(spark: SparkSession, posts: DataFrame, model_path: str,
                             folds: int = NUM_FOLDS) -> tuple[DataFrame, float]:
    """Train on labelled posts, store the model and its cross-validated accuracy under
    ``model_path``, and predict the language of every post without a usable label."""
    labelled, targets = labelled_and_targets(posts)
    features = featurizer()
    # features are built once and cut from their lineage; six fits read them
    labelled = features.transform(labelled).select("post_id", "lang", "features").checkpoint(eager=True)
    accuracy = cross_validated_accuracy(labelled, folds)
    learned = build_pipeline().fit(labelled)
    model = PipelineModel(stages=features.stages + learned.stages)
    model.write().overwrite().save(f"{model_path}/model")
    report = json.dumps({"folds": folds, "accuracy": accuracy, "languages": list(LANGUAGES)})
    spark.createDataFrame([(report,)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{model_path}/report")
    pred = _predict(model, targets.drop("lang"))
    return pred.select("post_id", "predicted_lang"), accuracy


def post_language_classifier_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = feed.posts(feed.feed_from_tables(spark, tables_dir), ["post_id", "text", "lang"])
    pred, _ = post_language_classifier(spark, posts, work_path(spark, "language-model"))
    return pred
