-- uses: headline_polarity_shares
SELECT headline_id, compound FROM headline_polarity_shares
