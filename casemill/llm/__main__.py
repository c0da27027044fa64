"""Run a corpus report: `python -m casemill.llm JOB --data DATA [--save RESULT]`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from casemill.llm import jobs
from casemill.session import build_session

JOBS = (
    jobs.repeated_passages,
    jobs.token_budget,
    jobs.personal_data_spans,
    jobs.quality_cascade,
    jobs.language_model_scores,
    jobs.near_duplicate_components,
    jobs.common_lines,
    jobs.formatted_chats,
    jobs.source_mix,
    jobs.benchmark_contamination,
)


def main(argv: Sequence[str] | None = None) -> None:
    jobs_by_name = {job.__name__: job for job in JOBS}
    job_help = "\n".join(
        f"{name}\n    {job.__doc__.splitlines()[0]}"
        for name, job in jobs_by_name.items()
    )
    parser = argparse.ArgumentParser(
        prog="casemill.llm",
        description=__doc__,
        epilog=job_help,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs_by_name, metavar="JOB")
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing its first rows",
    )
    args = parser.parse_args(argv)
    result_df = jobs_by_name[args.job](
        SparkSession.getActiveSession() or build_session(), args.data
    )
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
