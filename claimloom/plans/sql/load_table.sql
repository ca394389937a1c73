-- uses: loadable_prescribers
SELECT * EXCLUDE (row_no) FROM loadable_prescribers
UNION ALL SELECT * FROM prescribers ANTI JOIN loadable_prescribers USING (prescriber_id)
