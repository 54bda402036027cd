WITH tree AS ${collection_ledger}
SELECT * FROM ${receipt_lines}
