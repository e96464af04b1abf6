"""Command-line entry point for the corpus jobs: ``python -m chatweir.llm JOB DATA``."""

from chatweir.cli import main
from chatweir.llm import jobs

CLI_JOBS = (
    jobs.url_verdicts,
    jobs.quality_scores,
    jobs.toxicity_scores,
    jobs.secret_findings,
    jobs.exact_copy_groups,
    jobs.similarity_classes,
    jobs.deduplicated_passages,
    jobs.nearest_vectors,
    jobs.token_digests,
    jobs.packing_plan,
)

if __name__ == "__main__":
    main(offered={job.__name__: job for job in CLI_JOBS})
