WITH {response_facts}
SELECT feed_id, run_date, page,
       CAST(sum(coalesce(count, 0)) OVER (PARTITION BY feed_id, run_date ORDER BY page
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS fetched,
       total_count AS total,
       CASE WHEN total_count <> 0 THEN round_even(
         sum(coalesce(count, 0)) OVER (PARTITION BY feed_id, run_date ORDER BY page
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / total_count * 100, 1) END AS pct
FROM accepted
