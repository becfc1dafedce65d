"""Models learned from the feeds themselves: specimen type from class descriptions, objective
magnification from image properties, and canonical column names from recorded renames.

The first two are Spark ML pipelines: features are built with native transformers, the training rows
are aggregated (distinct) before fitting, and predictions are a distributed ``transform``. Column
names are compared with the recorded examples in plain joins.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import (HashingTF, IndexToString, RegexTokenizer, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cliniflow.functions.codes import class_code, specimen_type, strip_qualifiers
from cliniflow.functions.slides import OBJECTIVE_POWER_KEY
from cliniflow.operators.latest import asc, desc, first_per_group
from cliniflow.plans.lake import (csv_header_fields, lake_files, newest_file_per_dataset,
                                  rename_rules)
from cliniflow.plans.slides import slide_file_catalog
from cliniflow.sources.tables import read_table

SEED = 17


# Specimen type from class descriptions ----------------------------------------------------------

def specimen_class_pairs(lab: DataFrame) -> DataFrame:
    """Distinct (class code, class description) pairs of the lab feed, with the dictionary type."""
    pairs = lab.select(class_code("smart_specimen_class").alias("class_code"),
                       "smart_specimen_class_description").distinct()
    return pairs.withColumn("known_type", specimen_type("class_code"))


def fit_specimen_type_model(pairs: DataFrame):
    """Logistic regression over description words, trained on pairs with a known type.

    Words shared by both types (``PK``, ``Predose``) get small weights; the words that tell the
    matrix apart get large ones, which a frequency-based model would drown in the shared words.
    """
    train = pairs.where(F.col("known_type").isNotNull())
    stages = [
        RegexTokenizer(inputCol="_text", outputCol="_words", pattern="[^a-z0-9]+",
                       toLowercase=True),
        HashingTF(inputCol="_words", outputCol="_features", numFeatures=1 << 12, binary=True),
        StringIndexer(inputCol="known_type", outputCol="_label", stringOrderType="alphabetAsc"),
        LogisticRegression(featuresCol="_features", labelCol="_label", maxIter=200,
                           regParam=0.01, predictionCol="_prediction"),
    ]
    return Pipeline(stages=stages).fit(_description_text(train))


def _description_text(df: DataFrame) -> DataFrame:
    return df.withColumn("_text", F.coalesce("smart_specimen_class_description", F.lit("")))


def specimen_type_inference(lab: DataFrame) -> DataFrame:
    """Predicted specimen type (Serum or Plasma) for every (code, description) pair."""
    pairs = specimen_class_pairs(lab)
    model = fit_specimen_type_model(pairs)
    labels = model.stages[2].labels
    scored = model.transform(_description_text(pairs).withColumn(
        "known_type", F.coalesce("known_type", F.lit(labels[0]))))
    decode = IndexToString(inputCol="_prediction", outputCol="predicted_type", labels=labels)
    return decode.transform(scored).select("class_code", "smart_specimen_class_description",
                                           "predicted_type")


def specimen_type_inference_job(spark: SparkSession, root: str) -> DataFrame:
    return specimen_type_inference(read_table(spark, root, "lab_containers"))


# Objective magnification from image properties --------------------------------------------------

def image_features(listing: DataFrame) -> DataFrame:
    """Catalogued images with model features: resolution (microns per pixel), scanner vendor,
    file extension and size, and the observed objective power where the header carries it."""
    cat = slide_file_catalog(listing)
    props = F.col("properties")
    return cat.select(
        "path", "stem", "extension", "size_bytes",
        F.coalesce(F.try_element_at(props, F.lit("openslide.mpp-x")).try_cast("double"),
                   F.lit(-1.0)).alias("mpp_x"),
        F.coalesce(F.try_element_at(props, F.lit("openslide.vendor")), F.lit("unknown"))
        .alias("vendor"),
        F.log1p(F.col("size_bytes").cast("double")).alias("log_size"),
        F.try_element_at(props, F.lit(OBJECTIVE_POWER_KEY)).alias("observed_power"),
        props.isNull().alias("read_error"))


def _forest_pipeline(num_trees: int) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="vendor", outputCol="_vendor", handleInvalid="keep"),
        StringIndexer(inputCol="extension", outputCol="_ext", handleInvalid="keep"),
        StringIndexer(inputCol="observed_power", outputCol="_label"),
        VectorAssembler(inputCols=["mpp_x", "_vendor", "_ext", "log_size"],
                        outputCol="_features"),
        RandomForestClassifier(featuresCol="_features", labelCol="_label", numTrees=num_trees,
                               maxDepth=6, minInstancesPerNode=20, seed=SEED,
                               predictionCol="_prediction", probabilityCol="_probability"),
    ])


class MagnificationModel:
    """Objective-power predictor: a random forest over image features, or the most common
    observed power when the forest does not beat that baseline on held-out images."""

    def __init__(self, forest, majority: str, share: float):
        self.forest = forest
        self.majority = majority
        self.share = share

    def transform(self, features: DataFrame) -> DataFrame:
        if self.forest is None:
            return features.withColumn("predicted_power", F.lit(self.majority)) \
                .withColumn("confidence", F.lit(self.share))
        labels = self.forest.stages[2].labels
        scored = self.forest.transform(features.withColumn(
            "observed_power", F.coalesce("observed_power", F.lit(labels[0]))))
        decode = IndexToString(inputCol="_prediction", outputCol="predicted_power",
                               labels=labels)
        return decode.transform(scored).withColumn(
            "confidence", F.array_max(vector_to_array("_probability")))


def fit_magnification_model(features: DataFrame, num_trees: int = 40,
                            validation_share: float = 0.2) -> MagnificationModel:
    """Fit on images that report their power; keep the forest only if it beats the majority
    class on a held-out share of them, then refit it on all of them."""
    train = features.where(F.col("observed_power").isNotNull())
    counts = train.groupBy("observed_power").count().orderBy(F.desc("count"),
                                                             "observed_power").collect()
    total = sum(r["count"] for r in counts)
    majority, share = counts[0]["observed_power"], counts[0]["count"] / total
    fit_part, check_part = train.randomSplit([1 - validation_share, validation_share], seed=SEED)
    trial = _forest_pipeline(num_trees).fit(fit_part)
    scored = MagnificationModel(trial, majority, share).transform(
        check_part.withColumnRenamed("observed_power", "_truth")
        .withColumn("observed_power", F.col("_truth")))
    row = scored.select(F.avg((F.col("predicted_power") == F.col("_truth")).cast("double"))
                        .alias("acc"), F.avg((F.col("_truth") == majority).cast("double"))
                        .alias("base")).first()
    if row["acc"] is None or row["acc"] <= row["base"]:
        return MagnificationModel(None, majority, share)
    return MagnificationModel(_forest_pipeline(num_trees).fit(train), majority, share)


def predict_magnification(model: MagnificationModel, features: DataFrame) -> DataFrame:
    return model.transform(features)


def magnification_imputation(listing: DataFrame) -> DataFrame:
    """Objective magnification of every catalogued image: observed where the header has it,
    else predicted by the model or, where no model does better, the most common one (``source``
    tells which), with the confidence of the guess."""
    features = image_features(listing)
    model = fit_magnification_model(features)
    scored = predict_magnification(model, features.withColumnRenamed("observed_power", "_obs")
                                   .withColumn("observed_power", F.col("_obs")))
    observed = F.col("_obs").isNotNull()
    guess = F.lit("predicted" if model.forest else "most_common")
    return scored.select(
        "path", "stem",
        F.concat(F.when(observed, F.col("_obs")).otherwise(F.col("predicted_power")), F.lit("x"))
        .alias("max_magnification"),
        F.when(observed, F.lit("observed")).otherwise(guess).alias("source"),
        F.when(~observed, F.col("confidence")).alias("confidence"),
        "read_error")


def magnification_imputation_job(spark: SparkSession, root: str) -> DataFrame:
    return magnification_imputation(read_table(spark, root, "share_files"))


# Canonical column names from recorded renames ---------------------------------------------------

def _label_text(col: str) -> F.Column:
    return F.lower(strip_qualifiers(F.col(col)))


def recorded_renames(listing: DataFrame) -> DataFrame:
    """(label, canonical) per renamed label: the name recorded most often, the first in order if tied."""
    rules = rename_rules(listing).select(
        F.col("old_column_name").alias("label"),
        strip_qualifiers("new_column_name").alias("canonical")).where("label != canonical")
    counted = rules.groupBy("label", "canonical").agg(F.count(F.lit(1)).alias("n"))
    return first_per_group(counted, ["label"], [desc("n"), asc("canonical")]).drop("n")


def canonical_names(listing: DataFrame, renames: DataFrame) -> DataFrame:
    """Labels of each dataset's newest CSV and renamed-to names, without those renamed themselves."""
    newest = newest_file_per_dataset(listing).select("path")
    current = lake_files(listing).join(newest, "path", "left_semi").select(
        F.explode(csv_header_fields("first_line")).alias("label"))
    names = current.union(renames.select("canonical")).distinct()
    return names.join(renames, "label", "left_anti").select("label")


def most_similar_examples(labels: DataFrame, examples: DataFrame) -> DataFrame:
    """Per label the canonical name of the example that shares most of its character trigrams.

    Both tables hold distinct labels, whose number follows the feeds' columns and not their rows.
    """
    text = _label_text("label")
    grams = F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - 2, F.lit(1))),
                                         lambda i: F.substring(text, i, F.lit(3))))
    own = labels.select("label", F.size(grams).alias("n"), F.explode(grams).alias("gram"))
    known = examples.select(F.col("label").alias("example"), "canonical", F.size(grams).alias("m"),
                            F.explode(grams).alias("gram"))
    shared = own.join(known, "gram").groupBy("label", "n", "example", "canonical", "m").agg(
        F.count(F.lit(1)).alias("shared"))
    scored = shared.select("label", F.col("canonical").alias("similar"),
                           (2 * F.col("shared") / (F.col("n") + F.col("m"))).alias("similarity"))
    return first_per_group(scored, ["label"], [desc("similarity"), asc("similar")])


def column_label_matching(listing: DataFrame) -> DataFrame:
    """Canonical column name for every header label seen in the lake's CSV files.

    A label with recorded renames takes the most frequent one (``rule``), also when a newest file
    still has the label. Another label of a newest file, or one that renames lead to, keeps its name
    (``exact``). Any other label gets the name of the most similar known label (``similar``, with
    the similarity), or none when nothing resembles it (``none``).
    """
    renames = recorded_renames(listing)
    names = canonical_names(listing, renames)
    labels = lake_files(listing).select(
        F.explode(csv_header_fields("first_line")).alias("label")).distinct()
    known = renames.withColumn("method", F.lit("rule")).union(
        names.select("label", "label", F.lit("exact")))
    found = labels.join(known, "label", "left")
    similar = most_similar_examples(found.where("method is null").select("label"),
                                    known.select("label", "canonical"))
    return found.join(similar, "label", "left").select(
        "label", F.coalesce("canonical", "similar").alias("canonical_name"),
        F.coalesce("method", F.when(F.col("similar").isNotNull(), "similar"), F.lit("none"))
        .alias("method"), "similarity")


def column_label_matching_job(spark: SparkSession, root: str) -> DataFrame:
    return column_label_matching(read_table(spark, root, "share_files"))
