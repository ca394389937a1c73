-- uses: executive_summary, therapy_monthly_trend, top_drugs, denial_breakdown, payer_mix
-- uses: dispensing_performance, refill_adherence, top_prescribers, claims_by_state
-- uses: quarterly_trend, warehouse_quality
SELECT report_name, row_count, coalesce(counted, 0)::BIGINT AS control_total
FROM (
    SELECT 'executive_summary', count(*), sum(total_claims) FROM executive_summary
    UNION ALL SELECT 'therapy_monthly_trend', count(*), sum(claim_count) FROM therapy_monthly_trend
    UNION ALL SELECT 'top_drugs', count(*), sum(total_claims) FROM top_drugs
    UNION ALL SELECT 'denial_breakdown', count(*), sum(denial_count) FROM denial_breakdown
    UNION ALL SELECT 'payer_mix', count(*), sum(total_claims) FROM payer_mix
    UNION ALL SELECT 'dispensing_performance', count(*), sum(dispense_count)
    FROM dispensing_performance
    UNION ALL SELECT 'refill_adherence', count(*), sum(patient_count) FROM refill_adherence
    UNION ALL SELECT 'top_prescribers', count(*), sum(total_claims) FROM top_prescribers
    UNION ALL SELECT 'claims_by_state', count(*), sum(total_claims) FROM claims_by_state
    UNION ALL SELECT 'quarterly_trend', count(*), sum(total_claims) FROM quarterly_trend
    UNION ALL SELECT 'warehouse_quality', count(*), sum(issue_count) FROM warehouse_quality
) AS reports(report_name, row_count, counted)
