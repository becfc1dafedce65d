"""The custody history of specimens. All rows are made up."""

import datetime as dt

from cliniflow.plans.journeys import specimen_custody_history
from cliniflow.sources.tables import SCHEMAS


def test_repeated_events_count_once_in_the_custody_history(spark):
    lab = {"file_name": "lab_20220101.csv", "accession_number": "7", "container_number": "1",
           "specimen_collection_date": "2021-01-05", "container_receipt_date": "2021-01-05",
           "shipped_on_datetime": "2021-01-09 12:00"}
    names = SCHEMAS["lab_containers"].names
    lab = spark.createDataFrame([[lab.get(c) for c in names]] * 3, SCHEMAS["lab_containers"])
    history = specimen_custody_history(
        lab, spark.createDataFrame([], SCHEMAS["repository_samples"]))
    assert sorted(tuple(r) for r in history.drop("specimen").collect()) == [
        (1, "collected", dt.date(2021, 1, 5), None, None),
        (2, "lab_received", dt.date(2021, 1, 5), None, 0),
        (3, "shipped", dt.date(2021, 1, 9), None, 4)]
    assert "Aggregate" not in history._jdf.queryExecution().optimizedPlan().toString()
