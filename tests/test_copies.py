"""Repeated rows are found without a task holding all rows. All rows are made up."""

from cliniflow.operators.copies import repeated_rows
from cliniflow.plans.conformance import file_faults


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def _only_hashes_are_grouped_before_the_comparison(plan: str) -> bool:
    compared = plan.split("Join LeftSemi", 1)[1]
    grouped = [line for line in compared.splitlines() if "Aggregate [" in line]
    return bool(grouped) and all("Aggregate [_hash" in line for line in grouped)


def test_repeated_rows_are_compared_as_a_whole(spark):
    rows = [("a", None, 1), (None, "a", 1), ("a", None, 1), ("b", "c", 2), (None, None, None),
            (None, None, None), (None, None, None)]
    found = repeated_rows(spark.createDataFrame(rows, "x string, y string, z int"))
    assert {tuple(r) for r in found.collect()} == {("a", None, 1, 2), (None, None, None, 3)}
    assert _only_hashes_are_grouped_before_the_comparison(_optimized(found))


def test_faults_of_files_count_every_copy(spark):
    rows = [("f", "1", "2021-01-05")] * 3 + [("f", None, "soon")] * 2 + [("f", "2", None),
                                                                        (None, " ", None)]
    faults = file_faults("feed", spark.createDataFrame(rows, "file_name string, s string, d string"),
                         "s", "d")
    assert {tuple(r) for r in faults.collect()} == {("feed", "f", 6, 3, 2, 2),
                                                    ("feed", None, 1, 0, 1, 0)}
    assert _only_hashes_are_grouped_before_the_comparison(_optimized(faults))
