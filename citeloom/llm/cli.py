"""Apply one corpus operator to a data folder and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from citeloom.llm import queries
from citeloom.session import build_session
from citeloom.sources import filesystem

JOBS = {
    "secrets": queries.secret_report,
    "pages": queries.page_texts,
    "quality": queries.quality_report,
    "chats": queries.chat_texts,
    "mix": queries.source_mix,
    "urls": queries.url_verdicts,
    "toxicity": queries.toxicity_scores,
    "duplicates": queries.near_duplicate_groups,
    "leaks": queries.contamination_report,
    "tokens": queries.token_counts,
    "simhash": queries.simhash_groups,
    "codes": queries.vector_codes,
    "whiten": queries.whitened_embeddings,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, failing fast if the output directory already exists."""
    jobs_help = "\n".join(
        f"  {name:<12}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        "python -m citeloom.llm",
        description=__doc__,
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument("data_dir", help="folder of the input tables")
    parser.add_argument("output_dir", help="new folder for the result")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if filesystem.exists(spark, args.output_dir):
        parser.error(f"{args.output_dir} exists already.")
    JOBS[args.job](spark, args.data_dir).write.parquet(args.output_dir)
