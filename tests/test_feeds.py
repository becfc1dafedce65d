"""Drifting-header CSV reading over files written by the test."""

import os

from cliniflow.sources.feeds import read_drifting_csv, unique_names


def test_unique_names():
    assert unique_names(["a", "b", "a", "a"]) == ["a", "b", "a_2", "a_3"]


def test_read_drifting_csv_aligns_by_name(spark, scratch):
    # Made-up CSV files with drifting headers, invented for this test.
    files = {
        "f1.csv": 'id,name,"Tissue, Site"\n1,a,"x, y"\n2,b,z\n',
        "f2.csv": "name,id,extra\nc,3,e1\n",
        "f3.csv": "id,name,id\n4,d,44\n",
        "f4.csv": 'name,id,"Tissue, Site"\n"say ""hi""",5,w\n',
    }
    paths = []
    for name, text in files.items():
        p = os.path.join(scratch, name)
        with open(p, "w") as fh:
            fh.write(text)
        paths.append(p)
    df = read_drifting_csv(spark, paths)
    rows = {r["id"]: r.asDict() for r in df.collect()}
    assert set(rows) == {"1", "2", "3", "4", "5"}
    assert rows["1"]["name"] == "a" and rows["1"]["Tissue, Site"] == "x, y"
    assert rows["3"]["name"] == "c" and rows["3"]["extra"] == "e1" and rows["3"]["Tissue, Site"] is None
    assert rows["4"]["id_2"] == "44"
    assert rows["5"]["name"] == 'say "hi"'
    assert rows["2"]["source_file"].endswith("f1.csv")
