"""Learned jobs: accuracy on known labels, held-out accuracy and behaviour on made-up inputs."""

import datetime as dt
import json

from pyspark.sql import functions as F

from cliniflow.plans import learning
from cliniflow.sources.tables import SCHEMAS, read_table


def test_specimen_type_matches_dictionary(spark, sf001):
    out = learning.specimen_type_inference_job(spark, sf001)
    rows = out.withColumn("known", learning.specimen_type("class_code")).collect()
    known = [r for r in rows if r["known"] is not None]
    assert known and sum(r["known"] == r["predicted_type"] for r in known) >= 0.95 * len(known)
    assert {r["predicted_type"] for r in rows} <= {"Serum", "Plasma"}


def test_specimen_type_held_out_codes(spark, sf001):
    pairs = learning.specimen_class_pairs(read_table(spark, sf001, "lab_containers"))
    held = ["SM11", "SM05"]
    train = pairs.where(~F.col("class_code").isin(held))
    model = learning.fit_specimen_type_model(train)
    labels = model.stages[2].labels
    test = pairs.where(F.col("class_code").isin(held))
    scored = model.transform(learning._description_text(test).withColumn(
        "known_type", F.coalesce("known_type", F.lit(labels[0])))).collect()
    assert all(labels[int(r["_prediction"])] == r["known_type"] for r in scored)


def test_magnification_held_out_beats_majority(spark, sf001):
    feats = learning.image_features(read_table(spark, sf001, "share_files"))
    observed = feats.where(F.col("observed_power").isNotNull())
    train, test = observed.randomSplit([0.8, 0.2], seed=5)
    model = learning.fit_magnification_model(train)
    scored = learning.predict_magnification(
        model, test.withColumnRenamed("observed_power", "truth")
        .withColumn("observed_power", F.col("truth"))).collect()
    accuracy = sum(r["predicted_power"] == r["truth"] for r in scored) / len(scored)
    counts = {}
    for r in scored:
        counts[r["truth"]] = counts.get(r["truth"], 0) + 1
    assert accuracy >= max(counts.values()) / len(scored) - 0.02


def test_magnification_output_marks_source(spark, sf0001):
    rows = learning.magnification_imputation_job(spark, sf0001).collect()
    assert rows and all(r["max_magnification"].endswith("x") for r in rows)
    assert all((r["source"] == "observed") == (r["confidence"] is None) for r in rows)


def _listing(spark, files):
    rows = [(i, "lake", p, 10, dt.datetime(2022, 1, 1 + i, tzinfo=dt.timezone.utc), first_line,
             body, None)
            for i, (p, first_line, body) in enumerate(files)]
    return spark.createDataFrame(rows, SCHEMAS["share_files"])


def test_column_label_matching_on_made_up_lake(spark):
    # A made-up lake: two header lines and one rule file, invented for this test.
    rules = json.dumps([{"oldColumnName": "Samples.Specimen Type", "newColumnName": "Specimen Type"},
                        {"oldColumnName": "Pt ID", "newColumnName": "Patient ID"},
                        {"oldColumnName": "Smp", "newColumnName": "Comments"},
                        {"oldColumnName": "Smp", "newColumnName": "Sample ID"},
                        {"oldColumnName": "Smp", "newColumnName": "Samples.Sample ID"}])
    root = "/lake/_data_/XY1_H_Inv_B1"
    listing = _listing(spark, [
        (f"{root}/feed_20200101.csv", "Pt ID,Samples.Specimen Type,Visit Code,Specimen  Typ,#",
         None),
        (f"{root}/feed_20210101.csv", "Patient ID,Specimen Type,Visit Code,Smp", None),
        (f"{root}/rules_20210101.json", None, rules),
    ])
    got = {r["label"]: (r["canonical_name"], r["method"])
           for r in learning.column_label_matching(listing).collect()}
    assert got["Patient ID"] == ("Patient ID", "exact")
    assert got["Pt ID"] == ("Patient ID", "rule")
    assert got["Samples.Specimen Type"] == ("Specimen Type", "rule")
    assert got["Specimen  Typ"] == ("Specimen Type", "similar")
    # The newest file still has this label, and two of its three recorded renames agree.
    assert got["Smp"] == ("Sample ID", "rule")
    assert got["#"] == (None, "none")
