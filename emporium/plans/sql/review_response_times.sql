SELECT year, month, answered,
       CAST(CAST(sign(s_avg) * ((2 * abs(s_avg) + n_avg) // (2 * n_avg)) AS DECIMAL(38,0)) * 0.01 AS DOUBLE) AS avg_hours,
       CAST(CAST(sign(s_max) * ((2 * abs(s_max) + 3600) // 7200) AS DECIMAL(38,0)) * 0.01 AS DOUBLE) AS max_hours,
       within_24h
FROM (SELECT year(review_creation_date) AS year, month(review_creation_date) AS month, count(*) AS answered,
             CAST(sum(date_diff('second', review_creation_date, review_answer_timestamp)) AS HUGEINT) * 100 AS s_avg,
             CAST(count(*) AS HUGEINT) * 3600 AS n_avg,
             CAST(max(date_diff('second', review_creation_date, review_answer_timestamp)) AS HUGEINT) * 100 AS s_max,
             count(*) FILTER (WHERE date_diff('second', review_creation_date, review_answer_timestamp) <= 86400)
                 AS within_24h
      FROM fact_reviews
      WHERE review_creation_date IS NOT NULL AND review_answer_timestamp IS NOT NULL
      GROUP BY 1, 2)
