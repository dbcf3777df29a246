-- uses: arrival_variants
SELECT * EXCLUDE (variant) FROM arrival_variants WHERE variant = 'parity'
