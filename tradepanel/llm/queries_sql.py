"""DuckDB SQL equivalents of selected `queries`, run against views named after the source tables."""

NEAREST_VECTORS = """
    WITH vectors AS (
        SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS weights
        FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ), scores AS (
        SELECT q.vec_id AS query_id, c.vec_id,
               coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.weights, c.weights)]), 0) AS score
        FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
        WHERE q.vec_id % 100 = 0
    )
    SELECT query_id,
           row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
           vec_id, score::BIGINT AS score
    FROM scores QUALIFY rank <= 10
"""

REPEATED_PASSAGES = r"""
    WITH texts AS MATERIALIZED (
        SELECT row_number() OVER () AS row_no, doc_id,
               regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ), words AS (
        SELECT row_no, len(words) AS n_words, generate_subscripts(words, 1) AS place,
               unnest(words) AS word
        FROM texts
    ), passages AS (
        SELECT *, string_agg(word, ' ') OVER (
                   PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING
               ) AS passage
        FROM words
    ), starts AS (
        SELECT row_no, place, word,
               place + 34 <= n_words AND count(*) OVER (PARTITION BY passage) > 1 AS repeats
        FROM passages
    ), kept AS (
        SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
        FROM (
            FROM starts
            QUALIFY NOT bool_or(repeats) OVER (PARTITION BY row_no ORDER BY place ROWS 34 PRECEDING)
        ) GROUP BY row_no
    )
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
           sha256(coalesce(kept_text, '')) AS kept_sha256
    FROM texts LEFT JOIN kept USING (row_no)
"""
