WITH pairs AS (
    SELECT drug_id, payer_id, count(*) AS total_claims,
        count(*) FILTER (claim_status = 'Denied') AS denied_claims
    FROM claims GROUP BY ALL
), reasons AS (
    SELECT drug_id, payer_id, denial_reason AS top_reason
    FROM claims WHERE claim_status = 'Denied' AND denial_reason IS NOT NULL
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY drug_id, payer_id ORDER BY count(*) DESC, denial_reason
    ) = 1
)
SELECT pairs.*,
    (denied_claims * 100000 // total_claims * 0.001)::DECIMAL(20, 2) AS denial_rate_pct,
    (
        SELECT (sum(o.denied_claims) * 100000 // sum(o.total_claims) * 0.001)::DECIMAL(20, 2)
        FROM pairs AS o WHERE o.drug_id = pairs.drug_id AND o.payer_id <> pairs.payer_id
    ) AS other_payers_rate_pct,
    top_reason
FROM pairs LEFT JOIN reasons USING (drug_id, payer_id)
WHERE total_claims >= 10
