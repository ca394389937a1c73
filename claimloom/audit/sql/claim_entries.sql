-- The log's entries about claims, with both images as typed structs.
WITH images AS (
    SELECT log_id, side, CASE WHEN json_valid(image) THEN image END AS image
    FROM audit_log UNPIVOT INCLUDE NULLS (image FOR side IN (old_values, new_values))
), members AS (
    SELECT log_id, side, image,
        CASE WHEN json_type(image) = 'OBJECT' THEN json_keys(image) END AS keys
    FROM images
), by_type AS (
    SELECT log_id, side,
        map_from_entries([
            (k, image ->> k) FOR k IN keys IF json_type(image, k) = 'VARCHAR'
        ]) AS texts,
        map_from_entries([
            (k, try_cast(image ->> k AS DECIMAL(38, 10)))
            FOR k IN keys IF json_type(image, k) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        ]) AS numbers
    FROM members
), typed AS (
    SELECT log_id, side, {
        claim_id: texts['claim_id'],
        patient_id: texts['patient_id'],
        drug_id: texts['drug_id'],
        prescriber_id: texts['prescriber_id'],
        payer_id: texts['payer_id'],
        service_date: try_cast(
            regexp_extract(texts['service_date'], '^\d{4}-\d\d-\d\d$') AS DATE
        ),
        claim_status: texts['claim_status'],
        billed_amount_usd: try_cast(numbers['billed_amount_usd'] AS DECIMAL(10, 2)),
        paid_amount_usd: try_cast(numbers['paid_amount_usd'] AS DECIMAL(10, 2)),
        patient_copay_usd: try_cast(numbers['patient_copay_usd'] AS DECIMAL(10, 2)),
        diagnosis_code: texts['diagnosis_code'],
        denial_reason: texts['denial_reason'],
        days_supply: CASE WHEN numbers['days_supply'] % 1 = 0
            THEN try_cast(numbers['days_supply'] AS SMALLINT) END,
        quantity_dispensed: CASE WHEN numbers['quantity_dispensed'] % 1 = 0
            THEN try_cast(numbers['quantity_dispensed'] AS SMALLINT) END,
        created_at: try_cast(texts['created_at'] AS TIMESTAMP),
        updated_at: try_cast(texts['updated_at'] AS TIMESTAMP)
    } AS image
    FROM by_type
)
SELECT log.log_id, record_id AS claim_id, action, changed_by, changed_at,
    earlier.image AS old_image, later.image AS new_image
FROM audit_log AS log
JOIN typed AS earlier ON earlier.log_id = log.log_id AND earlier.side = 'old_values'
JOIN typed AS later ON later.log_id = log.log_id AND later.side = 'new_values'
WHERE table_name = 'claims'
