"""All-or-nothing publication of a run's six output files and manifest for the travel model."""

from pyspark.sql import DataFrame

from zonecast.operators.relational import create_literal_df
from zonecast.plans import runs
from zonecast.plans.outputs import run_outputs
from zonecast.plans.study import Study

# Manifest name for each output kind, in the order the outputs are produced.
OUTPUT_NAMES = {
    "accessibility": "employment_accessibility",
    "density": "activity_density",
    "streets": "intersection_density",
    "model_inputs": "household_features",
    "results": "split_households",
    "totals": "zone_totals",
}
MANIFEST_COUNT_TYPES = {
    "rows_in": "bigint",
    "rows_lost": "bigint",
    "rows_out": "bigint",
    "empty_fields": "bigint",
    "control_total": "double",
}


def publish_deliverables(study: Study, out_dir: str) -> DataFrame:
    """Run the model, publish its outputs with a manifest, and return the published manifest.

    For each output, the manifest records input, dropped and output row counts, the number of empty
    fields, and a control total (the sum of its finite measures). The manifest is removed first and
    published last, so whenever it exists, it matches the files in the output directory.
    """
    study.require_model_columns()
    runs.validate_land_use_inputs(study)
    runs.validate_skim_inputs(study)
    with run_outputs(study, out_dir, controls=True) as outputs:
        runs.preprocess(study, runs.from_peaks, outputs)
        runs.write_results(study, outputs.read("model_inputs"), outputs)
        entries = outputs.ledger.entries()
        rows = [
            (name, *map(entries[kind].get, MANIFEST_COUNT_TYPES))
            for kind, name in OUTPUT_NAMES.items()
        ]
        manifest = create_literal_df(
            study.spark, rows, {"output_name": "string", **MANIFEST_COUNT_TYPES}
        )
        outputs.write("receipt", manifest)
    return outputs.read("receipt")
