WITH spend AS (
    SELECT therapy_area, datediff('month', DATE '2000-01-01', service_date) AS month_no,
        sum(paid_amount_usd) AS paid
    FROM claims JOIN drugs USING (drug_id) GROUP BY ALL
), months AS (
    SELECT therapy_area,
        unnest(generate_series(min(month_no), (SELECT max(month_no) FROM spend))) AS month_no
    FROM spend GROUP BY therapy_area
), fitted AS (
    SELECT therapy_area, count(*) AS months, max(month_no) AS last_no, avg(month_no) AS mean_no,
        avg(coalesce(paid, 0)) AS mean_paid,
        if(count(*) > 1, regr_slope(coalesce(paid, 0), month_no), 0) AS slope
    FROM months LEFT JOIN spend USING (therapy_area, month_no) GROUP BY therapy_area
)
SELECT therapy_area,
    (DATE '2000-01-01' + to_months((last_no + ahead)::INTEGER))::DATE AS forecast_month,
    mean_paid + slope * (last_no + ahead - mean_no) AS forecast_paid,
    slope AS monthly_slope, months::INTEGER AS history_months
FROM (SELECT *, unnest([1, 2, 3]) AS ahead FROM fitted)
