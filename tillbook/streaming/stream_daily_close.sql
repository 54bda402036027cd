SELECT * FROM ${restated_closes}
