-- uses: audience_pairs
SELECT * FROM audience_pairs WHERE shared_count >= 3 AND similarity >= 0.1
