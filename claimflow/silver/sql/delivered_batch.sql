-- The claims of all claim files, cleaned as one batch.
WITH bronze AS ${delivered_claims}
SELECT * FROM ${silver_rows}
