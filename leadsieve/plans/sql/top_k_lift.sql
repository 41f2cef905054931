WITH placed AS (
    SELECT lead_is_converted AS label, row_number() OVER (ORDER BY priority_score DESC, lead_id) AS place,
           count(*) OVER () AS n, avg(lead_is_converted) OVER () AS overall
    FROM context_scorecard
), cutoffs AS (
    SELECT k::VARCHAR AS cutoff, k::BIGINT AS k FROM unnest([50, 100, 200, 500, 1000]) lengths(k)
    UNION ALL
    SELECT share || '%', greatest((SELECT count(*) FROM placed) * share // 100, 1) FROM unnest([10, 20]) shares(share)
)
SELECT cutoff, k, avg(label) AS rate, IF(overall = 0, 0, rate / overall) AS lift
FROM cutoffs JOIN placed ON place <= k AND k <= n
GROUP BY cutoff, k, overall
