import math
from pathlib import Path

import pytest

from anchorline.llm.language import LanguageModel
from anchorline.llm.saved_models import load_model, save_model
from anchorline.llm.toxicity import ExtremeValueDistribution, Lexicon, ToxicityModel

MODEL = ToxicityModel(
    Lexicon({"ёж": 2.5}, {}, -0.1), ExtremeValueDistribution(1 / 3, 1.0), math.inf, -2.0
)


def test_round_trip_preserves_floats_and_unicode(spark, out):
    save_model(spark, MODEL, out)
    assert load_model(spark, ToxicityModel, out) == MODEL


def test_rejects_overwrite_and_model_type_mismatch(spark, out):
    save_model(spark, MODEL, out)
    with pytest.raises(FileExistsError):
        save_model(spark, MODEL, out)
    with pytest.raises(ValueError, match="holds a ToxicityModel"):
        load_model(spark, LanguageModel, out)


def test_rejects_incomplete_model_directory(spark, out):
    Path(out).mkdir()
    with pytest.raises(FileNotFoundError):
        load_model(spark, ToxicityModel, out)
