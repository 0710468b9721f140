"""Tests for loading and up-front validation of settings and model specifications."""

from pathlib import Path

import pytest

from zonecast import (
    Settings,
    SettingsError,
    Specification,
    SpecificationError,
    load_settings,
    load_specification,
)
from zonecast.sources.documents import read_document, write_document
from zonecast.specification import DEFAULT_SPECIFICATION, Term

EXAMPLES_DIR = Path(__file__).parents[1] / "examples"


def test_example_settings_match_defaults(spark):
    assert load_settings(spark, EXAMPLES_DIR / "settings.yml") == Settings()


def test_specification_path_resolves_relative_to_settings_file(spark, tmp_path):
    specification = load_specification(spark, EXAMPLES_DIR / "specification.yml")
    document = read_document(spark, EXAMPLES_DIR / "settings.yml")
    write_document(spark, tmp_path / "model.json", specification.to_document())
    write_document(
        spark, tmp_path / "run.json", {**document, "specification": "model.json"}
    )

    assert load_settings(spark, tmp_path / "run.json").specification == specification


def test_error_lists_all_missing_and_unknown_settings(spark):
    document = read_document(spark, EXAMPLES_DIR / "settings.yml")
    del document["income_breaks"]

    with pytest.raises(
        SettingsError, match=r"\['income_breaks', 'region'\].*\['regoin'\]"
    ):
        Settings.from_document({**document, "region": None, "regoin": "METRO"})


@pytest.mark.parametrize(
    ("changes", "complaint"),
    [
        ({"region": None}, "region is missing"),
        ({"state": "25"}, "state"),
        ({"road_thresholds": 10}, "road_thresholds"),
        ({"road_thresholds": (), "transit_thresholds": ()}, "both empty"),
        ({"road_thresholds": (10, 10.0)}, "pctemp10a"),
        ({"direction": "sideways"}, "direction"),
        ({"income_breaks": (1, 2)}, "one upper edge"),
        ({"income_breaks": (1, 3, 2, 4)}, "ascending"),
        ({"vehicle_flags": ()}, "need a name"),
        ({"vehicle_flags": ("none", "HHINC_CAT1")}, "more than once"),
    ],
)
def test_invalid_settings_are_rejected(changes, complaint):
    with pytest.raises(SettingsError, match=complaint):
        Settings(**changes)


def test_first_coefficient_is_intercept():
    mapped_spec = Specification.from_coefficients(
        {"k": 1, "a": "2e-3"}, {"a": "workers"}
    )

    assert mapped_spec == Specification(1.0, (Term("a", "workers", 0.002),))
    assert Specification.from_coefficients({"k": 1, "a": 2}, {}).columns == ["a"]


@pytest.mark.parametrize(
    ("document", "complaint"),
    [
        ({"coeffs": {"k": 1}}, "field_map"),
        ({"field_map": {}}, "coeffs"),
        ({"coeffs": {}, "field_map": {}}, "at least an intercept"),
        (
            {"coeffs": {"k": 1, "a": None}, "field_map": {}},
            "'a' is not a finite number",
        ),
        (
            {"coeffs": {"k": 1, "a": 2, "b": 3}, "field_map": {"a": "x"}},
            r"field map: \['b'\]",
        ),
    ],
)
def test_incomplete_specifications_are_rejected(document, complaint):
    with pytest.raises(SpecificationError, match=complaint):
        Specification.from_document(document)


def test_specification_serialization_round_trip():
    assert (
        Specification.from_document(DEFAULT_SPECIFICATION.to_document())
        == DEFAULT_SPECIFICATION
    )
