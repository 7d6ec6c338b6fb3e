"""Clusters for several counts: fixed points, distances and silhouettes by direct calculation."""

from __future__ import annotations

import numpy as np

from riskframe.operators.cluster_study import cluster_fits, fit_summary
from riskframe.operators.customer import rfm
from riskframe.operators.labels import RFM_COLUMNS, proxy_label
from riskframe.sources.tables import read_transactions


def test_every_count_is_a_fixed_point(spark, small_dir):
    customers = rfm(read_transactions(spark, small_dir)).checkpoint()
    table = customers.where("recency IS NOT NULL").toPandas().set_index("CustomerId").sort_index()
    x = table[RFM_COLUMNS].to_numpy(float)
    z = (x - x.mean(0)) / x.std(0)
    fits = cluster_fits(customers, [2, 3, 5]).checkpoint()
    found = fits.toPandas()
    for k, rows in found.groupby("k"):
        rows = rows.set_index("CustomerId").sort_index()
        assert (rows.index == table.index).all() and set(rows.cluster) == set(range(k))
        centres = np.array([z[rows.cluster == c].mean(0) for c in range(k)])
        apart = np.sqrt(((z[:, None] - centres) ** 2).sum(2))
        own = apart[np.arange(len(z)), rows.cluster]
        ordered = np.sort(apart, 1)
        np.testing.assert_allclose(rows.distance, own, atol=1e-6)
        np.testing.assert_allclose(own, ordered[:, 0], atol=1e-6)
        np.testing.assert_allclose(rows.other_distance, ordered[:, 1], atol=1e-6)
        assert rows.silhouette.between(0, 1).all()
    three = found[found.k == 3].set_index("CustomerId").cluster.sort_index()
    label = proxy_label(customers).customers.toPandas().set_index("CustomerId").cluster.sort_index()
    assert (three == label).all()
    summary = {r.k: r for r in fit_summary(fits).collect()}
    assert sum(summary[5].sizes) == len(table) and summary[5].total_squared_distance < summary[2].total_squared_distance


def test_counts_above_the_distinct_points_are_left_out(spark):
    few = spark.createDataFrame([(1, 1, 1, 5.0), (2, 1, 1, 5.0), (3, 9, 2, 7.0)], "CustomerId int, recency int, frequency int, monetary double")
    assert {(r.k, r.cluster) for r in cluster_fits(few, [2, 3]).collect()} == {(2, 0), (2, 1)}
    assert cluster_fits(few.where("CustomerId = 1"), [2, 3]).count() == 0
