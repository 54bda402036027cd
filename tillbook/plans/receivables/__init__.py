"""Customer receivables, advances and payment-to-invoice reconciliation."""
