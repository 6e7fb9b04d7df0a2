"""Straightforward DuckDB reference implementations of the corpus queries expressible in SQL."""

_WORDS = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_TEXT = "coalesce(text, '')"
_LOWERCASE_TEXT = (
    f"translate({_TEXT}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

EXACT_DUPLICATES = f"""
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept, text_sha256
FROM (SELECT doc_id, sha256({_LOWERCASE_TEXT}) AS text_sha256 FROM documents)
WINDOW equal AS (PARTITION BY text_sha256)
"""

SIMILAR_GROUPS = f"""
WITH RECURSIVE
split AS (SELECT doc_id, {_WORDS.format(_LOWERCASE_TEXT)} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 1, 2)), lambda i: array_to_string(words[i:i + 2], ' ')
    )) AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS size
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.size >= 90 * (x.size + y.size - shared.size)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""

REPEATED_PASSAGES = f"""
WITH
split AS (SELECT doc_id, {_WORDS.format(_TEXT)} AS words FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 48)) AS start, unnest(list_transform(
        range(1, len(words) - 48), lambda i: array_to_string(words[i:i + 49], ' ')
    )) AS passage
    FROM split
),
repeated AS (
    SELECT doc_id, start FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
),
removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS place FROM repeated),
placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM split
),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

ARCHIVED_PAGES = """
SELECT page_id, payload_bytes, payload_digest,
       IF(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM (
    SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
           IF(strlen(payload) >= 100, nullif(min(page_id) OVER (PARTITION BY payload), page_id),
              NULL) AS refers_to
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
"""

BASE_QUALITY_COUNTS = rf"""
WITH
split AS (
    SELECT doc_id, {_TEXT} AS whole, {_WORDS.format(_TEXT)} AS words,
           list_filter(string_split({_TEXT}, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
           unnest(list_transform(range(1, len(words) - 1), lambda i: words[i:i + 2])) AS three
    FROM split
),
repeated AS (
    SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_covered
    FROM (SELECT doc_id, unnest(range(start, start + 3)) AS place FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words,
       len(words) < 50 OR 100 * coalesce(n_covered, 0) > 50 * len(words) AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""
