WITH texts AS (
    SELECT is_item, id, row_number() OVER () AS text_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION SELECT true, item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, width, place, array_to_string(list(word) OVER (
        PARTITION BY text_no, width ORDER BY place
        ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING), ' ') AS phrase
    FROM (SELECT is_item, id, text_no, len(words) AS n, unnest(words) AS word,
                 generate_subscripts(words, 1) AS place FROM texts), widths
    WHERE NOT is_item OR width = least(n, 10)
    QUALIFY place + width - 1 <= n
), hits AS (
    SELECT d.id, b.id::VARCHAR AS item, unnest(range(d.place, d.place + d.width)) AS word
    FROM windows d JOIN windows b USING (phrase)
    WHERE b.is_item AND NOT d.is_item
)
SELECT id AS doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM texts WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id, n_words
