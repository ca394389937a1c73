-- uses: wide_claims
SELECT * EXCLUDE (matched_rows) FROM wide_claims
