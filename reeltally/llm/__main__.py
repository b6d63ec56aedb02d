"""Command-line entry point for the corpus jobs: ``python -m reeltally.llm <job> --data-dir ...``."""

from reeltally.cli import main
from reeltally.llm import queries

JOBS = {
    job.__name__: job
    for job in (
        queries.document_quality,
        queries.documents_without_boilerplate,
        queries.near_duplicate_documents,
        queries.benchmark_contamination,
        queries.secrets_per_document,
        queries.personal_data_per_document,
        queries.nearest_embeddings,
        queries.byte_pair_round_trip,
        queries.token_file_contents,
    )
}

if __name__ == "__main__":
    main(jobs=JOBS)
