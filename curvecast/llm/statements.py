"""Brute-force DuckDB SQL versions of the corpus queries, used as reference implementations in tests."""

_WORDS_SQL = r"SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents"

REPEAT_REMOVAL = f"""
WITH split AS ({_WORDS_SQL}),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM split),
windows AS (
    SELECT *, if(place + 34 <= n, string_agg(word, ' ') OVER ahead, NULL) AS run
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
marked AS (SELECT doc_id, word, place, count(run) OVER (PARTITION BY run) > 1 AS repeats FROM windows),
judged AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS goes FROM marked)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE split AS ({_WORDS_SQL}),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM split),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 1 OR place + 4 <= n
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION SELECT reached.doc_id, other FROM reached JOIN links ON member = links.doc_id
)
SELECT doc_id, min(member) AS class_id, (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached GROUP BY doc_id
"""

MAXIMAL_CHATS = r"""
WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text FROM conversations
),
rendered AS (
    SELECT conv_id, role, sha256(length(role) || ':' || role || ':' || text) AS content,
        row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, content) AS place,
        '<|im_start|>' || role || chr(10) AS head,
        regexp_replace(text, '<(\|im_(start|end)\|>)', '< \1', 'g') || '<|im_end|>' AS body
    FROM turns
),
logs AS (SELECT conv_id, string_agg(content, '' ORDER BY place) AS contents FROM rendered GROUP BY conv_id),
surplus AS (
    SELECT a.conv_id FROM logs a JOIN logs b
    ON starts_with(b.contents, a.contents) AND (b.contents <> a.contents OR b.conv_id < a.conv_id)
)
SELECT conv_id, place - 1 AS position, count(*) OVER whole AS n_turns, role, head || body || chr(10) AS text,
    (sum(length(text)) OVER (PARTITION BY conv_id ORDER BY place) - length(text))::BIGINT AS start,
    (sum(length(text)) OVER whole)::BIGINT AS n_chars,
    if(role = 'assistant', start + length(head), NULL) AS trained_start, trained_start + length(body) AS trained_end
FROM rendered ANTI JOIN surplus USING (conv_id) WINDOW whole AS (PARTITION BY conv_id)
"""

PHRASE_COLLOCATIONS = r"""
WITH lowered AS (
    SELECT coalesce(lang, 'und') AS lang,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
clauses AS (SELECT lang, unnest(regexp_split_to_array(text, '[.,;:!?\x0A-\x0D]')) AS clause FROM lowered),
split AS (SELECT lang, regexp_extract_all(clause, '[^\x20\x09]+') AS words FROM clauses),
runs AS (
    SELECT lang, size, unnest([array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)])
        AS phrase
    FROM split, range(1, 5) sizes(size)
),
counts AS MATERIALIZED (SELECT lang, phrase, size, count(*) AS a FROM runs GROUP BY ALL),
totals AS (SELECT lang, sum(a)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang),
candidates AS (SELECT *, string_split(phrase, ' ') AS words FROM counts WHERE size > 1 AND a >= 30),
within AS (
    SELECT lang, array_to_string(words[i:j], ' ') AS phrase, max(a) AS longer
    FROM candidates, range(1, 4) firsts(i), range(2, 5) lasts(j) WHERE i < j AND j <= size AND j - i + 1 < size
    GROUP BY ALL
),
parts AS MATERIALIZED (
    SELECT lang, phrase, a, k, {lang: lang, phrase: array_to_string(words[1:k], ' ')} AS head,
        {lang: lang, phrase: array_to_string(words[k + 1:], ' ')} AS tail
    FROM candidates LEFT JOIN within USING (lang, phrase), range(1, 4) places(k)
    WHERE k < size AND 100 * coalesce(longer, 0) < 80 * a
),
keyed AS MATERIALIZED (SELECT {lang: lang, phrase: phrase} AS key, a AS f FROM counts),
cuts AS (
    SELECT lang, phrase, a, heads.f AS l, tails.f AS r, (2000000::HUGEINT * a // (l + r))::BIGINT AS score
    FROM parts JOIN keyed heads ON heads.key = head JOIN keyed tails ON tails.key = tail
    QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM cuts JOIN totals USING (lang) QUALIFY rank <= 2000
"""
