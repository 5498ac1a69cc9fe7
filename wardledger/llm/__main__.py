"""Run one text job on the tables of a corpus folder."""

from collections.abc import Sequence

from wardledger.cli import run_jobs_cli
from wardledger.llm import jobs

JOBS = (
    jobs.url_verdicts,
    jobs.page_texts,
    jobs.quality_verdicts,
    jobs.quality_scores,
    jobs.toxicity_scores,
    jobs.near_duplicates,
    jobs.repeated_passages,
    jobs.benchmark_contamination,
    jobs.token_digests,
    jobs.shuffled_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    run_jobs_cli(JOBS, "python -m wardledger.llm", __doc__, argv)


if __name__ == "__main__":
    main()
