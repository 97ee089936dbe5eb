"""SQL equivalents of the corpus queries that can be expressed in SQL."""

ARCHIVED_PAGES = """
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN original IS NULL THEN 'response' ELSE 'revisit' END AS record_type,
       original AS refers_to
FROM (SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
             CASE WHEN payload_bytes >= 1000
                  THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS original
      FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
  SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
  WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM (SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
      FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
QUALIFY rank <= 5
"""
