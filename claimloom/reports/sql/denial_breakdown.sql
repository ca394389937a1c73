SELECT brand_name, denial_reason, count(*) AS denial_count,
    (count(*) * 100000 // sum(count(*)) OVER (PARTITION BY brand_name) * 0.001)::DECIMAL(20, 2)
        AS pct_of_drug_denials
FROM claims JOIN drugs USING (drug_id)
WHERE claim_status = 'Denied'
GROUP BY brand_name, denial_reason
