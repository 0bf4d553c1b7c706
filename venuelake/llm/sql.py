"""DuckDB SQL that states the results of the corpus reports, where SQL can. The tests compare the two."""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(embedding) = len(list_filter(embedding, lambda x: isfinite(x)))
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id WHERE query.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 20
"""

DOCUMENTS_WITHOUT_BOILERPLATE = """
WITH lines AS (
    SELECT doc_id, source, place, line, trim(line, ' ' || chr(9) || chr(13)) AS content
    FROM documents, unnest(string_split(text, chr(10))) WITH ORDINALITY AS split(line, place)
), sites AS (
    SELECT source, count(*) AS pages FROM documents GROUP BY source
), boilerplate AS (
    SELECT lines.source, content FROM lines JOIN sites ON lines.source IS NOT DISTINCT FROM sites.source
    WHERE content <> '' GROUP BY lines.source, content, pages
    HAVING count(DISTINCT doc_id) >= 3 AND count(DISTINCT doc_id) / pages > 0.02
), kept AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (boilerplate.content IS NULL), '') AS text
    FROM lines LEFT JOIN boilerplate
        ON lines.source IS NOT DISTINCT FROM boilerplate.source AND lines.content = boilerplate.content
    GROUP BY doc_id
)
SELECT doc_id, kept.text, lang, source, if(kept.text <> documents.text, length(kept.text), n_chars) AS n_chars,
    coalesce(length(documents.text) - length(kept.text), 0) AS chars_removed
FROM documents LEFT JOIN kept USING (doc_id)
"""
