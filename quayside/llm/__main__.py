"""Run a corpus job from the command line: ``python -m quayside.llm JOB --data FOLDER``."""

import sys

from quayside.cli import main
from quayside.llm import jobs

JOBS = {
    job.__name__: job
    for job in (
        jobs.html_extraction,
        jobs.quality_scores,
        jobs.language_model_scores,
        jobs.near_duplicates,
        jobs.benchmark_contamination,
        jobs.secret_scan,
        jobs.token_counts,
        jobs.sampled_pieces,
        jobs.token_id_files,
        jobs.embedding_neighbours,
    )
}

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS))
