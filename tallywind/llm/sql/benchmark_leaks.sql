WITH items AS (
    SELECT item_id, text, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words,
        least(len(words), 5) AS width
    FROM benchmark
),
item_shingles AS (
    SELECT *, count(*) OVER (PARTITION BY item_id, text) AS item_shingles
    FROM (
        SELECT DISTINCT item_id, text,
            unnest([words[n + 1:n + width] FOR n IN range(len(words) - width + 1)]) AS shingle
        FROM items
        WHERE width > 0
    )
),
document_shingles AS (
    SELECT DISTINCT doc_id,
        unnest([words[n + 1:n + width] FOR n IN range(len(words) - width + 1)]) AS shingle
    FROM (SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM documents),
        (SELECT DISTINCT width FROM items WHERE width > 0)
)
SELECT doc_id, item_id, item_shingles, count(*) AS shared_shingles,
    shared_shingles / item_shingles AS containment
FROM document_shingles JOIN item_shingles USING (shingle)
GROUP BY doc_id, item_id, text, item_shingles
HAVING 5 * shared_shingles >= 4 * item_shingles
