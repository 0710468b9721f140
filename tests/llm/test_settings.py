"""Test that invalid settings are rejected before any table is read."""

import pytest

from zonecast.errors import SettingsError
from zonecast.llm.co_training import CoTrainingConfig
from zonecast.llm.sanitisation import RedactionPolicy


@pytest.mark.parametrize(
    ("settings", "name", "value"),
    [
        (RedactionPolicy, "least_support", 0),
        (RedactionPolicy, "generalise_from", float("nan")),
        (RedactionPolicy, "remove_from", 0.5),
        (CoTrainingConfig, "rounds", -1),
        (CoTrainingConfig, "confidence", 0.5),
        (CoTrainingConfig, "confidence", 97),
        (CoTrainingConfig, "pseudo_weight", -0.1),
        (CoTrainingConfig, "max_labelled", 0),
    ],
)
def test_error_message_names_invalid_setting(settings, name, value):
    with pytest.raises(SettingsError, match=name):
        settings(**{name: value})
