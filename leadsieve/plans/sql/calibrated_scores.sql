-- An isotonic rate is the greatest, over all lower starts, of the least mean label of a stretch that covers its score.
WITH scores AS MATERIALIZED (
    SELECT lead_id, split, label, priority_score, priority_bucket FROM fitted_scorecard
), totals AS (
    SELECT priority_score AS score, sum(count(*)) OVER rising AS leads, sum(sum(label)) OVER rising AS positives,
           leads - count(*) AS leads_before, positives - sum(label) AS positives_before
    FROM scores
    WHERE split = 'train'
    GROUP BY priority_score
    WINDOW rising AS (ORDER BY priority_score)
), rates AS MATERIALIZED (
    SELECT score, max(least_mean) AS rate
    FROM (
        SELECT last.score, min((last.positives - first.positives_before) / (last.leads - first.leads_before))
                   OVER (PARTITION BY first.score ORDER BY last.score DESC) AS least_mean
        FROM totals first JOIN totals last ON first.score <= last.score
    )
    GROUP BY score
)
SELECT scores.*,
       coalesce(below.rate + (above.rate - below.rate) * (priority_score - below.score)
                             / nullif(above.score - below.score, 0), below.rate, above.rate) AS conversion_probability
FROM scores
ASOF LEFT JOIN rates below ON priority_score >= below.score
ASOF LEFT JOIN rates above ON priority_score <= above.score
