"""Command-line entry point: `python -m zonecast.llm JOB --data FOLDER --out TABLE`."""

import argparse

from zonecast import start_session
from zonecast.llm import jobs

JOBS = {
    job.__name__: job
    for job in (
        jobs.page_texts,
        jobs.rule_verdicts,
        jobs.quality_scores,
        jobs.similar_documents,
        jobs.repeated_passages,
        jobs.repeated_strings,
        jobs.periodic_runs,
        jobs.word_forms,
        jobs.document_fingerprints,
        jobs.personal_data,
        jobs.source_mixture,
        jobs.token_counts,
        jobs.token_round_trip,
    )
}


def main() -> None:
    """Run one job and write its result."""
    parser = argparse.ArgumentParser(
        prog="python -m zonecast.llm", description=jobs.__doc__
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument("--out", required=True, help="new Parquet table for the result")
    args = parser.parse_args()
    JOBS[args.job](start_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
