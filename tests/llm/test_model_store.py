"""Test model store error handling. Each model's own tests cover its save/load round trip."""

import pytest

from postpulse.llm import model_store
from postpulse.llm.toxicity import ToxicityModel
from postpulse.llm.training import Calibration


def test_rejects_overwrite_and_model_type_mismatch(spark, tmp_path):
    path = str(tmp_path / "model")
    original = Calibration(0.1 + 0.2, -1e-300)
    model_store.save(spark, original, path)
    with pytest.raises(FileExistsError):
        model_store.save(spark, Calibration(1.0, 0.0), path)
    with pytest.raises(ValueError, match="holds a Calibration"):
        model_store.load(spark, ToxicityModel, path)
    assert model_store.load(spark, Calibration, path) == original


def test_load_raises_on_incomplete_model_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        model_store.load(spark, Calibration, str(tmp_path))
