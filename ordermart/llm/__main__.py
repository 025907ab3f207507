"""Run one text job on a folder of tables, and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from ordermart.llm import jobs
from ordermart.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.benchmark_leaks,
        jobs.chat_examples,
        jobs.exact_copy_groups,
        jobs.near_copy_components,
        jobs.personal_data_counts,
        jobs.quality_selection,
        jobs.repeated_passage_cuts,
        jobs.token_digests,
        jobs.toxicity_scores,
        jobs.url_verdicts,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m ordermart.llm", description=__doc__
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("data_dir", help="a folder with one <table>.parquet each")
    parser.add_argument("output", help="a new folder")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
