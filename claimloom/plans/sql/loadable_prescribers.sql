-- The cleaned prescribers that a lenient load accepts into the stored table.
-- uses: clean_prescribers, sound_rows
WITH RECURSIVE all_merged AS (
    SELECT npi FROM clean_prescribers
    UNION ALL SELECT npi FROM prescribers ANTI JOIN clean_prescribers USING (prescriber_id)
), sent AS (
    SELECT * FROM clean_prescribers
    WHERE row_no IN (SELECT row_no FROM sound_rows WHERE table_name = 'raw_prescribers')
        AND npi IN (SELECT npi FROM all_merged GROUP BY npi HAVING count(*) = 1)
), kept AS (
    SELECT npi FROM prescribers ANTI JOIN sent USING (prescriber_id)
    UNION
    SELECT stored.npi FROM kept JOIN sent USING (npi)
    JOIN prescribers AS stored USING (prescriber_id)
)
SELECT * FROM sent ANTI JOIN kept USING (npi)
