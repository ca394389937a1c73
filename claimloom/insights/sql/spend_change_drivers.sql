WITH totals AS (
    SELECT therapy_area, drug_id, year(service_date) AS year, sum(paid_amount_usd) AS paid,
        sum(if(days_supply IN (60, 90), days_supply, 30)) AS volume
    FROM claims JOIN drugs USING (drug_id) WHERE claim_status = 'Approved'
    GROUP BY therapy_area, year(service_date), ROLLUP (drug_id)
), compared AS (
    SELECT later.*, earlier.paid AS prior_paid,
        round(((earlier.paid * 1000)::HUGEINT * later.volume // earlier.volume)::BIGINT * 0.001, 2)
            AS expected
    FROM totals AS later JOIN totals AS earlier ON later.therapy_area = earlier.therapy_area
        AND later.drug_id IS NOT DISTINCT FROM earlier.drug_id AND later.year = earlier.year + 1
), prices AS (
    SELECT therapy_area, year, sum(if(drug_id IS NULL, 0, paid - expected)) AS price_effect
    FROM compared GROUP BY ALL
)
SELECT therapy_area, year, paid AS total_paid, prior_paid AS prior_year_paid,
    expected - prior_paid AS volume_effect, price_effect,
    paid - expected - price_effect AS mix_effect
FROM compared JOIN prices USING (therapy_area, year) WHERE drug_id IS NULL
