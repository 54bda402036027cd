-- A source that stands still gives the same control totals as a snapshot of it.
SELECT * FROM ${source_snapshot}
