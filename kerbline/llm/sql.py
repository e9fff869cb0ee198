"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATE_DOCUMENTS = f"""
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER equal AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, {_LOWERED} AS content FROM documents)
WINDOW equal AS (PARTITION BY content)
"""
