"""DuckDB reference queries used by the tests to validate the corpus queries that can be expressed in SQL."""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""

PHRASE_COLLOCATIONS = r"""
WITH texts AS (
    SELECT coalesce(lang, 'und') AS lang,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), pieces AS (
    SELECT lang, regexp_extract_all(unnest(regexp_split_to_array(text, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM texts
), occurrences AS (
    SELECT lang, unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words
    FROM pieces, range(1, 5) AS sizes(size)
), counts AS (
    SELECT lang, words, count(*) AS f FROM occurrences GROUP BY ALL HAVING f >= 30
), enclosing AS (
    SELECT lang, words[i : j] AS words, max(f) AS f
    FROM counts, range(1, 5) AS firsts(i), range(1, 5) AS lasts(j)
    WHERE i < j AND j <= len(words) AND j - i + 1 < len(words)
    GROUP BY ALL
), cuts AS MATERIALIZED (
    SELECT lang, words, f AS a, k, words[: k] AS first, words[k + 1 :] AS rest
    FROM counts, range(1, 4) AS places(k)
    WHERE k < len(words)
), weakest AS (
    SELECT lang, words, a, l, r, (2000000 * a::HUGEINT // (l + r))::BIGINT AS score
    FROM cuts
    JOIN counts AS firsts(lang, first, l) USING (lang, first)
    JOIN counts AS rests(lang, rest, r) USING (lang, rest)
    QUALIFY row_number() OVER (PARTITION BY lang, words ORDER BY score, k) = 1
), whole AS (
    SELECT lang, array_to_string(words, ' ') AS phrase, a, l, r, n, score
    FROM weakest
    JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
    LEFT JOIN enclosing USING (lang, words)
    WHERE 100 * coalesce(f, 0) < 80 * a
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, * EXCLUDE (lang)
FROM whole
QUALIFY rank <= 2000
"""

# Two words are at edit distance 1 if they differ by a single deleted or substituted letter.
SPELLING_VARIANTS_BODY = """
words AS (
    SELECT word, count(*) AS n FROM occurrences WHERE length(word) >= 7 GROUP BY word HAVING n >= 2
), shortened AS MATERIALIZED (
    SELECT word, place, word[: place - 1] || word[place + 1 :] AS rest
    FROM (SELECT word, unnest(range(1, length(word) + 1)) AS place FROM words)
), deletions AS (
    SELECT word, rest FROM shortened WHERE rest IN (SELECT word FROM words)
), near(word, other) AS (
    SELECT word, rest FROM deletions
    UNION SELECT rest, word FROM deletions
    UNION SELECT a.word, b.word FROM shortened AS a JOIN shortened AS b USING (place, rest) WHERE a.word <> b.word
), best AS (
    SELECT near.word, count(*) AS n_near, max(n) AS other_n, first(other ORDER BY n DESC, other) AS other
    FROM near JOIN words ON words.word = other
    GROUP BY near.word
), forms AS MATERIALIZED (
    SELECT word, if(other_n >= 10 * n, other, NULL) AS form, n, coalesce(n_near, 0) AS n_near,
        if(other_n >= 10 * n, other_n, NULL) AS form_n
    FROM words LEFT JOIN best USING (word)
), chains(word, root, further) AS (
    SELECT word, word, form FROM forms
    UNION ALL SELECT chains.word, forms.word, form FROM chains JOIN forms ON forms.word = further
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN chains USING (word) WHERE further IS NULL
"""

WORD_OCCURRENCES = """
SELECT doc_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-zÀ-ÿ]+'
)) AS word
FROM documents
"""

SPELLING_VARIANTS = (
    f"WITH RECURSIVE occurrences AS ({WORD_OCCURRENCES}), {SPELLING_VARIANTS_BODY}"
)
