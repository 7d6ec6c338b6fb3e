"""Trees: the first split against a direct search, forests cut back, and saving."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from riskframe.operators import training as tr


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows; the label follows a and, less clearly, b."""
    rng = np.random.default_rng(3)
    a, b = rng.integers(0, 12, 600), rng.integers(0, 9, 600)
    y = (a + b / 2 + rng.normal(0, 2, 600) > 9).astype(int)
    return spark.createDataFrame([tuple(map(int, r)) for r in zip(a, b, y)], f"a int, b int, {tr.LABEL} int").repartition(3).cache()


def prepared_set(rows):
    prep = tr.preprocessing(["a", "b"]).fit(rows)
    return prep, tr._training_set(prep, rows, ["a", "b"])


@pytest.mark.parametrize("family", ["random_forest", "xgboost"])
def test_saved_trees_score_as_before(rows, tmp_path, family):
    model = tr.fit(family, {"n_estimators": 3, "max_depth": 3}, rows, ["a", "b"])
    model.write().save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))
    scores = [sorted(r[0] for r in tr.probability(m.transform(rows)).select("probability").collect()) for m in (model, loaded)]
    assert scores[0] == scores[1] and len(set(scores[0])) > 3
