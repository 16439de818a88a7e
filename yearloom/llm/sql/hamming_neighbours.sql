WITH codes AS (
    SELECT vec_id, array_to_string([(x > 0)::INTEGER FOR x IN embedding], '')::BITSTRING AS code
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len(embedding) = (SELECT mode(len(embedding)) FROM embeddings)
), distances AS (
    SELECT query.vec_id AS query_id, item.vec_id, bit_count(xor(query.code, item.code))::INTEGER AS distance
    FROM codes AS query, codes AS item
    WHERE query.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id))::INTEGER AS rank,
       vec_id, distance
FROM distances
QUALIFY rank <= 10
