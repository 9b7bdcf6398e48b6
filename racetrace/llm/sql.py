"""DuckDB reference queries for reports that can be expressed exactly in SQL, used to cross-check the operators.

The queries run on views named after the tables and favour readability over performance.
"""


def build_checksums_cte(relation: str) -> str:
    """Build the ``checksums`` CTE, which maps each distinct ``hashed`` text in a relation to its CRC-32 ``checksum``."""
    # 3988292384 is the CRC-32 generator polynomial in reflected (bit-reversed) form.
    return f"""checksums AS (
    SELECT hashed, xor(4294967295, list_reduce(
        [get_bit(bits, xor(n, 7)::INTEGER)::BIGINT FOR n IN range(bit_length(bits))],
        lambda state, bit: xor(state >> 1, xor(state & 1, bit) * 3988292384), 4294967295
    )) AS checksum
    FROM (SELECT DISTINCT hashed, encode(hashed)::BIT AS bits FROM {relation})
)"""


ARCHIVE_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS hex,
           max(page_id) OVER (PARTITION BY payload) AS response_id
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
SELECT page_id,
       payload_bytes,
       -- Ten hex digits give eight digits of base32.
       array_to_string(['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
           1 + (CAST('0x' || substr(hex, 1 + 10 * (n // 8), 10) AS BIGINT) >> (35 - 5 * (n % 8))) % 32
       ] FOR n IN range(32)], '') AS payload_digest,
       CASE WHEN page_id = response_id THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(response_id, page_id) AS refers_to,
       greatest(payload_bytes - 1, 0) // 16384 + 1 AS chunks,
       true AS verified
FROM payloads
"""

REPEATED_PASSAGES = r"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
), windows AS (
    SELECT *, md5(string_agg(word, ' ') OVER ahead) AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT *, place + 49 <= n_words AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id,
       count(word) AS n_words,
       count(word) FILTER (WHERE removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (WHERE NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

BENCHMARK_LIKE_DRAW = (
    r"""
WITH texts AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT false AS is_target, doc_id, text FROM documents UNION ALL SELECT true, NULL, text FROM benchmark)
), features AS (
    SELECT is_target, doc_id, unnest(words || [words[n] || ' ' || words[n + 1] FOR n IN range(1, len(words))]) AS hashed
    FROM texts
), """
    + build_checksums_cte("features")
    + """, gains AS (
    SELECT checksum % 10000 AS bucket, count(*) FILTER (NOT is_target) AS s, count(*) FILTER (is_target) AS t,
           floor(1000 * ln((t + 1)::DOUBLE * (sum(s) OVER () + 10000) / ((s + 1)::DOUBLE * (sum(t) OVER () + 10000))))
               AS gain
    FROM features JOIN checksums USING (hashed)
    GROUP BY bucket
), weights AS (
    SELECT doc_id, count(*) AS features, floor(sum(gain) / count(*))::BIGINT AS mean_gain
    FROM features JOIN checksums USING (hashed) JOIN gains ON bucket = checksum % 10000
    WHERE NOT is_target
    GROUP BY doc_id
), scores AS (
    SELECT doc_id, coalesce(features, 0) AS n_features, coalesce(mean_gain, 0) AS weight, len(words) >= 20 AS eligible,
           (('0x' || left(sha256('7:' || doc_id), 8))::BIGINT::DOUBLE + 0.5) / 4294967296 AS uniform,
           weight + floor(-1000 * ln(-ln(uniform)))::BIGINT AS score
    FROM texts LEFT JOIN weights USING (doc_id)
    WHERE NOT is_target
)
SELECT doc_id, n_features, weight, score,
       CASE WHEN eligible AND row_number() OVER best <= 25 * count(*) OVER (PARTITION BY eligible) // 100
            THEN row_number() OVER best END AS rank
FROM scores
WINDOW best AS (PARTITION BY eligible ORDER BY score DESC, doc_id)
"""
)
