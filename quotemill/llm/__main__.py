"""Run one corpus job over a folder of tables, and save its report as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from quotemill.llm import jobs
from quotemill.session import build_session

JOBS = (
    jobs.page_texts,
    jobs.language_id,
    jobs.quality_report,
    jobs.license_scan,
    jobs.line_dedup,
    jobs.simhash_groups,
    jobs.substring_dedup,
    jobs.suffix_array_dedup,
    jobs.benchmark_contamination,
    jobs.piece_encoding,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    jobs_by_name = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="python -m quotemill.llm", description=__doc__
    )
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds documents.parquet and the other tables",
    )
    parser.add_argument("--save", required=True, help="new folder for the report")
    options = parser.parse_args(argv)
    jobs_by_name[options.job](build_session(), options.data).write.parquet(options.save)


if __name__ == "__main__":
    main()
