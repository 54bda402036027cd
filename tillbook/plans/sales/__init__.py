"""Sales and tenders by branch, time and customer."""
