-- uses: quality_checks
SELECT sum(issues_found)::BIGINT AS issues_total,
    (count(*) FILTER (status = 'Pass'))::INTEGER AS pass_count,
    5 AS total_checks, 100 * pass_count / 5 AS score, score > 80 AS healthy
FROM quality_checks
