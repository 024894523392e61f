"""One run of all stages, and the laws that its models and reports keep."""

import os

import pytest

from brasa.plans import modelling
from brasa.plans.modelling import ModelStore
from brasa.plans.stages import TABLES, run_all_stages


@pytest.fixture(scope="module")
def run(spark, data_root):
    """All stages over the smallest tables, with fewer starts of k-means than usual."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(modelling, "STARTS", 1)
        patch.setattr(modelling, "ELBOW_KS", [2, 4])
        data_dir = os.path.join(data_root, "sf0.001")
        trained = []
        for name in ("train_classifier", "fit_clusters"):
            whole = getattr(ModelStore, name)
            patch.setattr(ModelStore, name, lambda self, name=name, whole=whole: (trained.append(name), whole(self))[1])
        listed = run_all_stages(spark, data_dir).collect()
        yield ModelStore(spark, data_dir), listed, trained


def test_every_table_is_written_and_listed(run):
    store, listed, trained = run
    assert [(r.stage, r.table_name) for r in listed] == [(s, n) for s, names in TABLES.items() for n in names] and len(listed) == 19
    assert all(store.ws.read(r.table_name).count() == r.n_rows > 0 for r in listed)
    assert trained == ["train_classifier", "fit_clusters"]


def test_models_keep_their_laws(run, spark):
    store = run[0]
    importance = [tuple(r) for r in store.ws.read("feature_importance").orderBy("importance", ascending=False).collect()]
    assert importance[0][0] == "brightness" and sum(v for _, v in importance) == pytest.approx(1)
    inertia = [r.inertia for r in store.ws.read("elbow_curve").orderBy("k").collect()]
    assert inertia == sorted(inertia, reverse=True)
    report = store.ws.read("trained_cluster_report").collect()
    assert sum(r.n for r in report) == store.ws.read("trained_cluster_points").count() and sum(r.pct for r in report) == pytest.approx(100)
    scored = store.predictions()
    assert scored.count() == store.classifier_rows().count() and {r[0] for r in scored.select("predicted_risk").distinct().collect()} <= set(store.classes())
