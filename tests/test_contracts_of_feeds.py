"""Feed loads fail loudly when a kept column is missing."""

import pytest

from cliniflow.plans import lab, repository, tissue
from cliniflow.sources.tables import read_table


@pytest.mark.parametrize("loader,table,column", [
    (lab.lab_feed_load, "lab_containers", "container_barcode"),
    (repository.repository_feed_load, "repository_samples", "sampletype"),
    (tissue.tissue_feed, "tissue_biopsies", "tisbiop_sampd"),
])
def test_missing_kept_column_fails(spark, sf0001, loader, table, column):
    df = read_table(spark, sf0001, table).drop(column)
    with pytest.raises(ValueError, match=column):
        loader(df)
