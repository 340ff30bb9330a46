"""Command line: ``python -m driftloom.llm list | describe JOB | run JOB --data DIR``."""

from driftloom.__main__ import main
from driftloom.llm import jobs

JOBS = (
    jobs.chat_transcripts,
    jobs.document_quality,
    jobs.language_model_scores,
    jobs.near_duplicate_groups,
    jobs.nearest_embeddings,
    jobs.packed_pieces,
    jobs.page_texts,
    jobs.personal_data_report,
    jobs.source_mix,
    jobs.token_store_round_trip,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
