-- uses: wide_claims
SELECT check_name, issues_found, if(issues_found = 0, 'Pass', 'Review') AS status
FROM (
    SELECT count(*) FILTER (diagnosis_code IS NULL) AS "Claims with missing diagnosis code",
        count(*) FILTER (claim_status = 'Approved' AND paid_amount_usd = 0)
            AS "Approved claims with $0 paid",
        count(*) FILTER (paid_amount_usd > billed_amount_usd) AS "Paid amount exceeds billed",
        count(*) FILTER (claim_status = 'Denied' AND denial_reason IS NULL)
            AS "Missing denial reason on denials",
        count(*) FILTER (state IS NULL) AS "Patients with missing state"
    FROM wide_claims
) UNPIVOT (issues_found FOR check_name IN (*))
