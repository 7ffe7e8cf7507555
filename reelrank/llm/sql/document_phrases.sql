-- Phrases of two to four words per language, counted by listing every run of words.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(string_split_regex(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), worded AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
), counts AS (
    SELECT lang, size, phrase, count(*)::HUGEINT AS a
    FROM (
        SELECT lang, size, unnest([array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
        FROM worded, (SELECT unnest([1, 2, 3, 4]) AS size)
    )
    GROUP BY ALL
), totals AS (
    SELECT lang, sum(a) AS n FROM counts WHERE size = 1 GROUP BY lang
), candidates AS (
    SELECT *, string_split(phrase, ' ') AS words FROM counts WHERE size >= 2 AND a >= 30
), cuts AS (
    SELECT lang, phrase, a, k, array_to_string(words[:k], ' ') AS head, array_to_string(words[k + 1:], ' ') AS tail
    FROM candidates, (SELECT unnest([1, 2, 3]) AS k)
    WHERE k < size
), scored AS (
    SELECT c.lang, c.phrase, c.a, c.k, h.a AS l, t.a AS r, 2000000 * c.a // (h.a + t.a) AS score
    FROM cuts c
    JOIN counts h ON h.lang = c.lang AND h.phrase = c.head
    JOIN counts t ON t.lang = c.lang AND t.phrase = c.tail
), lowest AS (
    SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1
), inner_phrases AS (
    SELECT lang, a AS longer, unnest([array_to_string(words[i : i + part - 1], ' ') FOR i IN range(1, size - part + 2)]) AS phrase
    FROM candidates, (SELECT unnest([2, 3]) AS part)
    WHERE part < size
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, encode(phrase)) AS rank
    FROM lowest l
    WHERE NOT EXISTS (FROM inner_phrases i WHERE i.lang = l.lang AND i.phrase = l.phrase AND 100 * i.longer >= 80 * l.a)
)
SELECT lang, rank::BIGINT AS rank, phrase, a::BIGINT AS a, l::BIGINT AS l, r::BIGINT AS r, n::BIGINT AS n, score::BIGINT AS score
FROM ranked JOIN totals USING (lang)
WHERE rank <= 2000
