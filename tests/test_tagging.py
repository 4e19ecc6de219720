"""The category and tag models must train sequentially so they do not need scratch space at the same time."""

import time

from contentrec.queries import tagging


def test_category_and_tag_models_train_sequentially(spark, tmp_path, monkeypatch):
    events = []

    def fake_train(*_):
        events.append("start")
        time.sleep(0.5)
        events.append("end")

    for name in ("train_category_model", "train_tag_model"):
        monkeypatch.setattr(f"contentrec.plans.tagging.{name}", fake_train)
    monkeypatch.setattr(tagging, "_tag_batch", lambda *_: events.append("tag"))
    tagging.tag_with_trained_models(spark, str(tmp_path))
    assert events == ["start", "end", "start", "end", "tag"]
