-- uses: shown_claims
SELECT count(*) AS total,
    count(*) FILTER (claim_status = 'Approved') AS approved,
    count(*) FILTER (claim_status = 'Denied') AS denied,
    100 * approved / greatest(total, 1) AS approval_rate,
    coalesce(sum(billed_amount_usd), 0)::DECIMAL(20, 2) AS total_billed,
    coalesce(sum(paid_amount_usd), 0)::DECIMAL(20, 2) AS total_paid,
    format('{:,}', total) AS total_label,
    format('{:,}', approved) AS approved_label,
    format('{:,}', denied) AS denied_label,
    format('{:.1f}%', round_even(1000 * approved / greatest(total, 1), 0) / 10)
        AS approval_rate_label,
    format('${:.1f}M', round_even(total_billed / 100000, 0) / 10) AS billed_label,
    format('${:.1f}M', round_even(total_paid / 100000, 0) / 10) AS paid_label
FROM shown_claims
