"""Run a corpus job from the command line: ``python -m playmart.llm JOB CORPUS OUTPUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from playmart.llm import jobs
from playmart.session import build_session
from playmart.storage import scratch_scope

JOBS = {
    job.__name__: job
    for job in (
        jobs.nearest_vectors,
        jobs.byte_bpe_round_trip,
        jobs.near_duplicate_components,
        jobs.toxicity_scores,
        jobs.quality_verdicts,
        jobs.license_labels,
        jobs.secret_findings,
        jobs.token_file_round_trip,
        jobs.archive_round_trip,
        jobs.packed_pieces,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="playmart.llm", description="Apply one operator to a whole corpus."
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("corpus", help="a folder with the input tables as NAME.parquet")
    parser.add_argument("output", help="a new folder for the result")
    options = parser.parse_args(argv)
    spark = build_session()
    with scratch_scope(spark):
        JOBS[options.job](spark, options.corpus).write.parquet(options.output)


if __name__ == "__main__":
    main()
