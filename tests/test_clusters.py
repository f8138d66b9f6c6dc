"""K-means that depends on the data alone, and tables with few distinct vectors."""

from __future__ import annotations

import pytest

from incident_analytics.operators import cluster
from incident_analytics.operators.encode import encode
from incident_analytics.sources import read_stops


def test_same_centres_for_any_layout(spark, sf0001):
    encoded = encode(read_stops(spark, sf0001))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    found = []
    try:
        for partitions, files in ((8, 1), (17, 5), (200, 1)):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            found.append(cluster.fit_kmeans(encoded.repartition(files)).centers)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for other in found[1:]:
        for one, two in zip(found[0], other):
            assert one == pytest.approx(two, abs=1e-3)


def test_one_distinct_vector_leaves_a_cluster_empty(spark, sf0001):
    row = encode(read_stops(spark, sf0001)).limit(1).collect()
    same = spark.createDataFrame(row * 5)
    _, sizes = cluster.fit_and_size(same, k=2)
    assert {r["cluster"]: r["rows"] for r in sizes.collect()} == {0: 5, 1: 0}
