"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

NEAREST_EMBEDDINGS = """
WITH signs AS (
    SELECT vec_id, [coalesce(x > 0 AND NOT isnan(x), false) FOR x IN embedding] AS bits
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len(embedding) > 0
), distances AS (
    SELECT q.vec_id AS query_id, n.vec_id AS neighbor_id,
           len([i FOR i IN range(1, len(q.bits) + 1) IF q.bits[i] != n.bits[i]]) AS distance
    FROM signs q, signs n
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id))::INTEGER AS rank,
       neighbor_id, distance
FROM distances
QUALIFY rank <= 10
"""
