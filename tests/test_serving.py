"""What is served while models and streams change: stored versions, restarts and redeliveries."""

import os

import pytest

from caseflow.plans import training
from caseflow.plans.kb import inbound


def test_the_better_model_is_served(spark, small_dir, tmp_path):
    root = str(tmp_path / "models")
    rows = {r["model"]: r for r in training.retrain_and_promote(spark, small_dir, root).collect()}
    assert rows["candidate"]["serves"] == (rows["candidate"]["macro_f1"] > rows["served"]["macro_f1"]) != rows["served"]["serves"]
    assert len(os.listdir(f"{root}/versions")) == 2
    assert len([f for f in os.listdir(f"{root}/served") if not f.startswith(".")]) == 1 + rows["candidate"]["serves"]
