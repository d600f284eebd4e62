"""Journey parameters and the shared work folder."""

from __future__ import annotations

import pytest

from claimpath.config import JourneyConfig
from claimpath.session import run_dir, shared_dir


def test_config_defaults_and_changes():
    cfg = JourneyConfig(basket=["A", "B"])
    assert cfg.basket == ("A", "B") and cfg.klass == ("A", "B")
    assert cfg.with_(class_basket=["A"]).klass == ("A",)
    assert cfg.with_(final_only=True).final_only and not cfg.final_only
    with pytest.raises(ValueError):
        JourneyConfig(basket=())
    assert JourneyConfig(basket=(), basket_where="drug_class = 'X'").basket == ()


def test_run_folders_live_under_the_checkpoint_folder(spark):
    base = shared_dir(spark)
    assert base == spark.sparkContext.getCheckpointDir().rstrip("/")
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first.startswith(f"{base}/claimpath/job-") and first != second
