"""Jobs that validate, apply and compare user-defined model specifications."""

import logging

from pyspark.sql import DataFrame, SparkSession

from zonecast.operators import scoring, specifications
from zonecast.plans.study import Study
from zonecast.settings import DEFAULT_SETTINGS, Settings
from zonecast.sources.csv_files import publish_csv
from zonecast.sources.model_inputs import model_input_types
from zonecast.sources.scratch import output_path

log = logging.getLogger(__name__)

OFFENDING_TERMS_FILE = "offending_terms.csv"


def specification_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Bind terms to model-input columns and report which specifications are usable."""
    bound_terms = _load_bound_terms(Study.open(spark, data_dir, settings))
    return bound_terms.drop("coefficient", "input_column")


def custom_specification(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score every household under each usable specification, and report the unusable ones."""
    study = Study.open(spark, data_dir, settings)
    bound_terms = _load_bound_terms(study)
    report_path = output_path(spark, out_dir, OFFENDING_TERMS_FILE)
    if not publish_csv(
        specifications.offending_terms(bound_terms), report_path
    ).isEmpty():
        log.warning(
            "some specifications cannot run; %s lists their offending terms",
            report_path,
        )
    usable_specs = specifications.collect_usable_specifications(bound_terms)
    scored = specifications.score_specifications(
        scoring.fill_missing(study.features), usable_specs
    )
    return scored.select("spec_name", "hid", "taz", "log_veh", "vehicles")


def specification_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count households by vehicle-class transition under each usable specification."""
    study = Study.open(spark, data_dir, settings)
    usable_specs = specifications.collect_usable_specifications(
        _load_bound_terms(study)
    )
    scored = study.score(study.households)
    return specifications.count_class_transitions(
        scored, usable_specs, settings.top_vehicle_class
    )


def _load_bound_terms(study: Study) -> DataFrame:
    terms = study.inputs.read("model_specs")
    return specifications.bind_terms(terms, model_input_types(study.settings))
