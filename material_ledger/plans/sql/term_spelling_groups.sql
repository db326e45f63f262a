WITH RECURSIVE long_terms AS (
    FROM terms WHERE length(term) >= 5
),
links AS MATERIALIZED (
    SELECT a.term AS member, b.term AS neighbour
    FROM long_terms a JOIN long_terms b ON abs(length(a.term) - length(b.term)) <= 1
    WHERE if(abs(length(a.term) - length(b.term)) <= 1, levenshtein(a.term, b.term), 2) = 1
),
reached AS (
    SELECT term AS origin, term AS member FROM long_terms
    UNION
    SELECT origin, neighbour FROM reached JOIN links USING (member)
)
SELECT own.term, own.article_count,
       first(other.term ORDER BY other.article_count DESC, other.term) AS group_term,
       count(*) AS group_size,
       (count(DISTINCT other.material) FILTER (other.is_known))::INT AS group_materials
FROM reached JOIN long_terms own ON own.term = origin JOIN long_terms other ON other.term = member
GROUP BY own.term, own.article_count
