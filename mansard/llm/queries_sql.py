"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

from mansard.llm.words import WORD_PATTERN

_LOWER_CASE = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_WORDS = f"""(
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
        len(words) AS n_words
    FROM (SELECT doc_id, regexp_extract_all({_LOWER_CASE}, '{WORD_PATTERN}') AS words
        FROM documents))"""

LINK_SIMILAR_DOCUMENTS = f"""
    WITH RECURSIVE shingles AS (
        SELECT DISTINCT doc_id, shingle FROM (
            SELECT *, string_agg(word, ' ') OVER (
                PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS shingle
            FROM {_WORDS})
        WHERE place >= least(5, n_words)),
    sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    links AS (
        SELECT one, other FROM (
            SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
            FROM shingles a JOIN shingles b USING (shingle) WHERE one <> other GROUP BY ALL)
        JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)),
    reachable AS (
        SELECT doc_id, doc_id AS reached FROM documents
        UNION SELECT doc_id, other FROM reachable JOIN links ON one = reached)
    SELECT doc_id, n_shingles,
        (SELECT min(reached) FROM reachable r WHERE r.doc_id = sizes.doc_id) AS component_id,
        (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
    FROM sizes"""

SCORE_DOCUMENTS = f"""
    WITH ngrams AS (
        SELECT *, lag(word) OVER text AS before, lag(word, 2) OVER text AS two_before
        FROM {_WORDS} WINDOW text AS (PARTITION BY doc_id ORDER BY place)),
    counted AS (
        SELECT doc_id, place, least(place, 3) AS size,
            greatest(count(*) OVER () - n_words, 1) AS other_words,
            count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, doc_id) AS ones,
            count(before) OVER (PARTITION BY word, before)
                - count(before) OVER (PARTITION BY word, before, doc_id) AS twos,
            count(two_before) OVER (PARTITION BY word, before, two_before)
                - count(two_before) OVER (PARTITION BY word, before, two_before, doc_id) AS threes
        FROM ngrams),
    scored AS (
        SELECT doc_id, ones, size - sign(ones) - sign(twos) - sign(threes) AS given_up, CASE
            WHEN threes > 0 THEN threes / lag(twos) OVER text
            WHEN twos > 0 THEN twos / lag(ones) OVER text
            ELSE greatest(ones, 1) / other_words END AS frequency
        FROM counted WINDOW text AS (PARTITION BY doc_id ORDER BY place))
    SELECT doc_id, count(ones) AS n_words, count(*) FILTER (ones = 0) AS n_unseen,
        count(*) FILTER (given_up > 0) AS n_backed_off,
        coalesce(fsum(log10(frequency * pow(0.4, given_up))), 0) AS log10_score,
        pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
    FROM documents LEFT JOIN scored USING (doc_id) GROUP BY doc_id"""
