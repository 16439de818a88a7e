WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), worded AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words, unnest([1, 2, 3, 4, 5]) AS size FROM pieces
), occurrences AS (
    SELECT lang, size,
           unnest([array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM worded
), totals AS (
    SELECT lang, count(*) AS n FROM occurrences WHERE size = 1 GROUP BY lang
), frequent AS (
    SELECT lang, phrase, size, string_split(phrase, ' ') AS words, count(*) AS f
    FROM occurrences GROUP BY lang, phrase, size HAVING count(*) >= 100
), cuts AS (
    SELECT lang, phrase, words, f AS a, unnest(range(1, size)) AS k
    FROM frequent AS candidate
    WHERE NOT EXISTS (
        FROM frequent AS longer
        WHERE longer.lang = candidate.lang AND longer.size > candidate.size AND longer.f >= candidate.f
          AND contains(' ' || longer.phrase || ' ', ' ' || candidate.phrase || ' '))
), scored AS (
    SELECT cuts.lang, cuts.phrase, a, first_part.f AS l, rest.f AS r, n,
           (1000::HUGEINT * a * n // (first_part.f::HUGEINT * rest.f))::BIGINT AS score
    FROM cuts
    JOIN totals ON totals.lang = cuts.lang
    JOIN frequent AS first_part
        ON first_part.lang = cuts.lang AND first_part.phrase = array_to_string(cuts.words[: k], ' ')
    JOIN frequent AS rest ON rest.lang = cuts.lang AND rest.phrase = array_to_string(cuts.words[k + 1 :], ' ')
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored
QUALIFY rank <= 2000
