WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingled AS (
    SELECT doc_id, CASE WHEN len(words) > 0 THEN list_distinct(list_transform(
        range(1, greatest(len(words) - 1, 2)), lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2])
    )) ELSE [] END AS shingles
    FROM split
), held AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingled
), linked AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM held one JOIN held other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))
), reached(doc_id, partner) AS (
    SELECT doc_id, doc_id FROM shingled
    UNION
    SELECT reached.doc_id, linked.partner FROM reached JOIN linked ON reached.partner = linked.doc_id
)
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(partner) FROM reached WHERE reached.doc_id = shingled.doc_id) AS component_id,
       (SELECT count(*) FROM linked WHERE linked.doc_id = shingled.doc_id) AS n_links
FROM shingled
