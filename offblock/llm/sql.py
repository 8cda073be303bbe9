"""DuckDB SQL equivalents of the corpus queries that can be expressed in plain SQL."""

from __future__ import annotations

from offblock.llm.queries import SITE_RULES
from offblock.llm.url_filter import SOFT_TERMS, STRICT_TERMS

_WORDS_CTE = r"""worded AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[\pL\pM\pN]+') AS words FROM documents
)"""

SIMILARITY_CLASSES = f"""
WITH RECURSIVE {_WORDS_CTE},
shingles AS (
    SELECT DISTINCT doc_id, coalesce(array_to_string(nullif(words[place : place + 4], []), ' '), text) AS shingle
    FROM worded JOIN documents USING (doc_id), unnest(range(1, greatest(len(words) - 4, 1) + 1)) AS places(place)
    WHERE text <> ''
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT one.doc_id, other.doc_id AS partner FROM sized AS one JOIN sized AS other USING (shingle)
    WHERE one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 5 * count(*) >= 4 * (one.size + other.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS relative FROM documents
    UNION SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = relative
)
SELECT doc_id, min(relative) AS class_id, (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached GROUP BY doc_id"""

TRIGRAM_SCORES = f"""
WITH {_WORDS_CTE},
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
ngrams AS (
    SELECT *, lag(word) OVER reading || ' ' || word AS pair, lag(word, 2) OVER reading || ' ' || pair AS triple
    FROM placed WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
),
elsewhere AS (
    SELECT doc_id, place, greatest(count(*) OVER () - count(*) OVER (PARTITION BY doc_id), 1) AS total,
           count(word) OVER (PARTITION BY word) - count(word) OVER (PARTITION BY word, doc_id) AS singles,
           count(pair) OVER (PARTITION BY pair) - count(pair) OVER (PARTITION BY pair, doc_id) AS pairs,
           count(triple) OVER (PARTITION BY triple) - count(triple) OVER (PARTITION BY triple, doc_id) AS triples
    FROM ngrams
),
scored AS (
    SELECT doc_id, singles, least(place, 3) - sign(singles) - sign(pairs) - sign(triples) AS backoffs,
           CASE WHEN triples > 0 THEN triples / lag(pairs) OVER reading
                WHEN pairs > 0 THEN pairs / lag(singles) OVER reading
                ELSE greatest(singles, 1) / total END AS frequency
    FROM elsewhere WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(frequency) AS n_words, coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs,
       count(*) FILTER (singles = 0) AS n_unknown,
       coalesce(sum(log10(frequency) + backoffs * log10(0.4)), 0) AS log10_score,
       pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id) GROUP BY doc_id"""

URL_VERDICTS = rf"""
WITH rules(verdict, site, start) AS (VALUES {", ".join(str(tuple(rule)) for rule in SITE_RULES)}),
soft(term, weight) AS (VALUES {", ".join(map(str, SOFT_TERMS.items()))}),
parsed AS (
    SELECT page_id, regexp_extract_all(lower(url_decode(coalesce(url, ''))), '\pL+') AS words,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
judged AS (
    SELECT *, len(list_filter(words, lambda word: word IN {STRICT_TERMS})) AS strict_hits,
           len(list_filter(words, lambda word: word IN {tuple(SOFT_TERMS)})) AS soft_hits,
           (SELECT coalesce(sum(weight), 0) FROM soft WHERE list_contains(words, term))::DOUBLE AS soft_weight
    FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, start)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || start) DESC) = 1
)
SELECT page_id, host, path, site || start AS rule,
       coalesce(verdict, if(strict_hits > 0 OR soft_weight >= 1, 'block', 'allow')) AS verdict,
       strict_hits, soft_hits, soft_weight
FROM judged"""

NEAREST_SIGN_CODES = """
WITH codes AS (
    SELECT vec_id, array_to_string(list_transform(embedding, lambda x: if(x > 0, '1', '0')), '') AS code FROM embeddings
    WHERE list_bool_and(list_transform(embedding, lambda x: coalesce(isfinite(x), false)))
      AND list_bool_or(list_transform(embedding, lambda x: x <> 0))
),
compared AS (
    SELECT asked.vec_id AS query_id, codes.vec_id, hamming(asked.code, codes.code)::INTEGER AS distance
    FROM codes AS asked JOIN codes ON asked.vec_id <> codes.vec_id WHERE asked.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id))::INTEGER AS rank,
       vec_id, distance
FROM compared QUALIFY rank <= 10"""

ARCHIVED_PAYLOADS = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
           if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY html), page_id), NULL) AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads"""
