"""Command-line entry point: ``python -m creditloom.llm JOB CORPUS [options]``."""

from creditloom.cli import main
from creditloom.llm import jobs

JOBS = {
    job.__name__: job
    for job in (
        jobs.url_verdicts,
        jobs.page_texts,
        jobs.quality_verdicts,
        jobs.quality_scores,
        jobs.duplicate_classes,
        jobs.nearest_embeddings,
        jobs.token_counts,
        jobs.piece_ids,
        jobs.stored_token_ids,
        jobs.packed_pieces,
        jobs.training_sequences,
    )
}

if __name__ == "__main__":
    main(offered=JOBS)
