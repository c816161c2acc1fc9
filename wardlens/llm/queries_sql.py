"""DuckDB SQL versions of the corpus queries that can be expressed in SQL, using one row per word."""

_SPLIT_WORDS_SQL = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"

BACKOFF_SCORES = f"""
WITH split AS (SELECT doc_id, {_SPLIT_WORDS_SQL.format("lower(text)")} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS w, generate_subscripts(words, 1) AS place FROM split),
grams AS (
    SELECT *, lag(w) OVER in_order AS v, lag(w, 2) OVER in_order AS u FROM placed
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
),
elsewhere AS (
    SELECT doc_id, place,
        greatest(count(*) OVER () - count(*) OVER (PARTITION BY doc_id), 1) AS total,
        count(*) OVER (PARTITION BY w) - count(*) OVER (PARTITION BY w, doc_id) AS c1,
        count(v) OVER (PARTITION BY v, w) - count(v) OVER (PARTITION BY v, w, doc_id) AS c2,
        count(u) OVER (PARTITION BY u, v, w) - count(u) OVER (PARTITION BY u, v, w, doc_id) AS c3
    FROM grams
),
scored AS (
    SELECT doc_id, CASE WHEN c3 > 0 THEN 3 WHEN c2 > 0 THEN 2 WHEN c1 > 0 THEN 1 ELSE 0 END AS n,
        log10(0.4) * (least(place, 3) - n) + log10(CASE
            WHEN c3 > 0 THEN c3 / lag(c2) OVER in_order
            WHEN c2 > 0 THEN c2 / lag(c1) OVER in_order
            ELSE greatest(c1, 1) / total END) AS score
    FROM elsewhere WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(n) AS n_words, coalesce(sum(score), 0) AS log10_score,
    pow(10, -avg(score)) AS perplexity,
    [{", ".join(f"count(*) FILTER (n = {n})" for n in range(4))}] AS hits
FROM documents LEFT JOIN scored USING (doc_id) GROUP BY doc_id"""

# Treats `source` as a plain hostname; URLs are not parsed.
RULE_VERDICTS = f"""
WITH split AS (
    SELECT doc_id, nullif(lower(trim(source)), '') AS host, coalesce(text, '') AS content,
        {_SPLIT_WORDS_SQL.format("content")} AS words
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER ahead = 8
),
twice AS (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS repeated
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS covered FROM twice) GROUP BY doc_id
),
lines AS (
    SELECT doc_id, count(*) AS n_lines, count(*) - count(DISTINCT line) AS again
    FROM (SELECT doc_id, unnest(string_split(content, chr(10))) AS line FROM split)
    WHERE len({_SPLIT_WORDS_SQL.format("line")}) > 0 GROUP BY doc_id
),
measured AS (
    SELECT doc_id, host, len(words) AS n_words,
        coalesce(length(array_to_string(words, '')), 0) AS word_chars,
        len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
        coalesce(again, 0) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
        n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
        base_failed OR 10 * n_symbols > word_chars OR 10 * n_dup_lines > 3 * n_lines AS failed
    FROM split LEFT JOIN repeats USING (doc_id) LEFT JOIN lines USING (doc_id)
),
hosts AS (
    SELECT host, count(*) AS n, count(*) FILTER (failed) AS failures FROM measured
    WHERE host IS NOT NULL GROUP BY host
),
moments AS (
    SELECT *, avg(failures / n) OVER () AS mean, var_samp(failures / n) OVER () AS variance,
        avg(1 / n) OVER () AS chance, avg(n) OVER () AS size
    FROM hosts
),
verdicts AS (
    SELECT host, variance / nullif(mean * (1 - mean), 0) - chance AS excess,
        greatest(CASE WHEN excess > 0 THEN (1 - chance) / excess - 1 ELSE size END, 10) AS weight,
        (failures + mean * weight) / (n + weight) AS rate
    FROM moments
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND coalesce(rate <= 0.5, true) AS kept, host, rate AS host_failure_rate,
    coalesce(rate > 0.5, false) AS host_rejected
FROM measured LEFT JOIN verdicts USING (host)"""
