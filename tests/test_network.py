"""Tests for the autoencoder's parameter count and tensor validation."""

import numpy as np
import pytest

from flowsieve.model.autoencoder import Autoencoder, Sizes
from tests.builders import make_untrained_model

INPUT_MATRIX = np.random.default_rng(0).uniform(0, 900, (12, 9))


def test_default_model_has_971_parameters_in_20_tensors():
    assert (
        Sizes().parameter_count == 971
        and len(Autoencoder.random(Sizes(), 0).tensors) == 20
    )


@pytest.mark.parametrize(
    "damage",
    [
        {"enc2.bias": np.zeros(3)},
        {"dec2.bias": np.full(9, np.nan)},
        {"mu.weight": None},
    ],
)
def test_model_rejects_invalid_tensors(damage):
    with pytest.raises(ValueError):
        make_untrained_model().updated(damage)
