WITH counts AS MATERIALIZED (
    SELECT doc_id, term, count(*)::DOUBLE AS frequency, sum(count(*)) OVER (PARTITION BY doc_id)::DOUBLE AS length
    FROM (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\pL\pM\pN]+')) AS term FROM documents)
    GROUP BY doc_id, term
), weights AS (
    SELECT term, ln(1 + ((SELECT count(*) FROM documents) - count(*) + 0.5) / (count(*) + 0.5)) AS weight
    FROM counts
    GROUP BY term
), mean_length AS (
    SELECT sum(frequency) / (SELECT count(*) FROM documents) FROM counts
), impacts AS (
    SELECT doc_id, term,
           weight * frequency * 2.2 / (frequency + 1.2 * (0.25 + 0.75 * length / (FROM mean_length))) AS impact
    FROM counts JOIN weights USING (term)
), scores AS (
    SELECT asked.doc_id AS query_id, impacts.doc_id, round(sum(impact), 6) AS score
    FROM counts asked JOIN impacts USING (term)
    WHERE asked.doc_id % 100 = 0
    GROUP BY asked.doc_id, impacts.doc_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id) AS rank, doc_id, score
FROM scores
QUALIFY rank <= 10
