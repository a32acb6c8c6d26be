"""Connected components of link tables."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tardy.llm.components import components


def test_links_may_differ_each_time_they_are_computed(spark):
    """Links found inside tasks depend on row order, so a second computation may join a component otherwise."""

    def chain(rows):
        nodes = np.random.default_rng().permutation(rows["id"])
        return pd.DataFrame({"a": nodes[:-1], "b": nodes[1:]})

    links = spark.range(1200).groupBy(F.col("id") % 20).applyInPandas(chain, "a long, b long")
    found = components(links).toPandas()
    assert sorted(found["node"]) == list(range(1200))
    assert (found["root"] == found["node"] % 20).all()


def test_no_links_and_links_of_a_node_with_itself(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
    assert components(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0
