-- The five nearest other embeddings of every fiftieth one, by comparing all pairs.
SELECT query.vec_id AS query_id, other.vec_id,
       list_cosine_similarity(query.embedding::DOUBLE[], other.embedding::DOUBLE[]) AS score
FROM embeddings query JOIN embeddings other ON other.vec_id != query.vec_id
WHERE query.vec_id % 50 = 0
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY score DESC, other.vec_id) <= 5
