SELECT
    source_file, count(*) AS n_lines,
    count(*) FILTER (status = 'loaded') AS n_loaded,
    count(*) FILTER (status = 'superseded') AS n_superseded,
    count(reason) AS n_rejected,
    sum(if(status = 'loaded', grand_total, 0))::DECIMAL(28, 2) AS loaded_total
FROM ${export_lines}
GROUP BY source_file
