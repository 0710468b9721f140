"""Household vehicle ownership forecasts for travel demand models, on Apache Spark."""

from zonecast.errors import (
    ConvergenceError,
    InputError,
    SettingsError,
    SpecificationError,
    ZonecastError,
)
from zonecast.plans.study import Study
from zonecast.session import start_session
from zonecast.settings import OutputFiles, Settings
from zonecast.sources.documents import load_settings, load_specification
from zonecast.specification import Specification

__all__ = [
    "ConvergenceError",
    "InputError",
    "OutputFiles",
    "Settings",
    "SettingsError",
    "Specification",
    "SpecificationError",
    "Study",
    "ZonecastError",
    "load_settings",
    "load_specification",
    "start_session",
]
