"""Command-line entry point for the corpus jobs: ``python -m kerbline.llm --help``."""

from kerbline.llm import jobs

COMMANDS = (
    jobs.document_languages,
    jobs.document_quality,
    jobs.document_toxicity,
    jobs.document_licences,
    jobs.exact_duplicate_documents,
    jobs.near_duplicate_documents,
    jobs.embedding_duplicates,
    jobs.source_mix,
    jobs.document_tokens,
    jobs.shard_documents,
)
