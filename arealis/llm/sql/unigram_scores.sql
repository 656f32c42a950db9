-- uses: lowered_documents
WITH id_bits AS (
    SELECT *, flatten([[(ascii(digit) >> k & 1)::BIGINT FOR k IN range(8)] FOR digit IN split(doc_id::VARCHAR, '')]) AS bits
    FROM lowered_documents
), checksums AS (
    -- CRC-32, one bit at a time.
    SELECT *, xor(list_reduce(list_prepend(4294967295, bits), lambda crc, b: xor(crc >> 1, (xor(crc, b) & 1) * 3988292384)),
                  4294967295) AS crc32
    FROM id_bits
), tokens AS (
    -- A space is no word, so it can stand for the end of a text.
    SELECT doc_id, crc32 % 10 = 0 AS held_out, unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM checksums
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1::DOUBLE) / (n + 0.1::DOUBLE * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
