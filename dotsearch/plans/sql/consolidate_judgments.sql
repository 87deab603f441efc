SELECT query_id, post_id, count(*) AS n_judgments, count(grade) AS n_graded,
       avg(grade) AS mean_grade, min(grade) AS min_grade, max(grade) AS max_grade,
       min(grade) <> max(grade) AS disagree
FROM relevance_judgments GROUP BY query_id, post_id
