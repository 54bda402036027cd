WITH tree AS ${collection_by_precedence}
SELECT * FROM ${receipt_lines}
