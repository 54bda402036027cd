"""Registry of all jobs. Each job takes a SparkSession and a source, and returns a DataFrame."""

from tillbook.plans.audit.data_quality import (
    broken_reference_audit,
    customer_name_variants,
    invoice_validation,
    late_invoices,
)
from tillbook.plans.audit.duplicates import (
    duplicate_invoice_suspects,
    duplicate_payment_suspects,
    duplicate_till_row_suspects,
    return_sale_matching,
)
from tillbook.plans.audit.evidence import audit_sample, invoice_number_gaps
from tillbook.plans.audit.misplaced_money import (
    foreign_branch_tenders,
    ledger_omitted_returns,
    register_unassigned_amounts,
)
from tillbook.plans.audit.report_gaps import (
    cash_definition_comparison,
    cutoff_comparison,
    report_rule_differences,
)
from tillbook.plans.audit.unreported import unreported_receipts
from tillbook.plans.closing.daily_closes import daily_close, daily_close_restatement
from tillbook.plans.closing.month_end import month_end_report_pack
from tillbook.plans.closing.reconciliation import daily_close_reconciliation
from tillbook.plans.closing.register_refresh import register_refresh
from tillbook.plans.closing.settlement import invoice_settlement
from tillbook.plans.ingest.change_feed import invoice_upsert, invoice_version_history
from tillbook.plans.ingest.offline_exports import (
    export_till_rows,
    invoice_export_ingest,
)
from tillbook.plans.ingest.snapshots import database_extract, source_snapshot
from tillbook.plans.models.forecast import branch_sales_forecast
from tillbook.plans.models.repayment import credit_repayment_model
from tillbook.plans.models.segments import customer_segments
from tillbook.plans.receivables.advances import (
    advance_fifo_matching,
    order_advance_balances,
)
from tillbook.plans.receivables.clusters import settlement_clusters
from tillbook.plans.receivables.credit import (
    credit_aging,
    credit_collection_cohorts,
    customer_statements,
    daily_receivable_balance,
)
from tillbook.plans.receivables.money_received import (
    collections_by_receipt_date,
    platform_settlement,
)
from tillbook.plans.reports.answers import report_request_answers
from tillbook.plans.reports.ledger import (
    applied_advances,
    collection_ledger,
    ledger_tender_lines,
    open_advances,
)
from tillbook.plans.reports.opening import user_opening_reports
from tillbook.plans.reports.pooled import (
    collection_all_branches,
    pooled_drilldown,
    pooled_groups,
)
from tillbook.plans.reports.precedence import (
    collection_by_precedence,
    precedence_drilldown,
    precedence_groups,
)
from tillbook.plans.reports.receipts import ledger_receipts, precedence_receipts
from tillbook.plans.reports.registers import (
    branch_invoice_register,
    branch_invoice_register_footer,
    invoice_register,
    invoice_register_footer,
    register_csv_export,
    register_subtotals,
)
from tillbook.plans.reports.requests import (
    rejected_report_requests,
    report_request_scopes,
    report_request_totals,
    user_default_branch,
)
from tillbook.plans.reports.till_tree import pos_tender_tree
from tillbook.plans.sales.estimates import (
    approx_common_change_amounts,
    approx_distinct_customers,
    approx_ticket_quantiles,
)
from tillbook.plans.sales.takings import (
    branch_daily_trend,
    hourly_sales_profile,
    monthly_vat,
    top_home_customers,
)
from tillbook.plans.sales.tenders import (
    cash_drawer_balance,
    cash_share_outliers,
    split_tender_combinations,
    tender_mix_cube,
)
from tillbook.streaming.live_changes import (
    stream_cancellation_alerts,
    stream_daily_close,
    stream_invoice_upsert,
)
from tillbook.streaming.live_credit import stream_credit_balances
from tillbook.streaming.live_exports import stream_export_ingest
from tillbook.streaming.live_sales import (
    stream_business_day_sales,
    stream_tender_totals,
    stream_till_shifts,
)

__all__ = [
    # Reports
    "collection_ledger",
    "ledger_tender_lines",
    "applied_advances",
    "open_advances",
    "collection_all_branches",
    "pooled_groups",
    "pooled_drilldown",
    "collection_by_precedence",
    "precedence_groups",
    "precedence_drilldown",
    "ledger_receipts",
    "precedence_receipts",
    "invoice_register",
    "branch_invoice_register",
    "invoice_register_footer",
    "branch_invoice_register_footer",
    "register_subtotals",
    "register_csv_export",
    "user_default_branch",
    "report_request_scopes",
    "rejected_report_requests",
    "report_request_totals",
    "report_request_answers",
    "user_opening_reports",
    "pos_tender_tree",
    # Closing
    "daily_close",
    "daily_close_restatement",
    "daily_close_reconciliation",
    "register_refresh",
    "invoice_settlement",
    "month_end_report_pack",
    # Ingest
    "invoice_upsert",
    "invoice_version_history",
    "invoice_export_ingest",
    "export_till_rows",
    "source_snapshot",
    "database_extract",
    # Audit
    "invoice_validation",
    "broken_reference_audit",
    "customer_name_variants",
    "late_invoices",
    "duplicate_invoice_suspects",
    "duplicate_payment_suspects",
    "duplicate_till_row_suspects",
    "return_sale_matching",
    "invoice_number_gaps",
    "audit_sample",
    "foreign_branch_tenders",
    "register_unassigned_amounts",
    "ledger_omitted_returns",
    "unreported_receipts",
    "report_rule_differences",
    "cutoff_comparison",
    "cash_definition_comparison",
    # Receivables
    "order_advance_balances",
    "advance_fifo_matching",
    "settlement_clusters",
    "credit_aging",
    "customer_statements",
    "daily_receivable_balance",
    "credit_collection_cohorts",
    "collections_by_receipt_date",
    "platform_settlement",
    # Sales
    "approx_distinct_customers",
    "approx_ticket_quantiles",
    "approx_common_change_amounts",
    "monthly_vat",
    "hourly_sales_profile",
    "branch_daily_trend",
    "top_home_customers",
    "tender_mix_cube",
    "split_tender_combinations",
    "cash_drawer_balance",
    "cash_share_outliers",
    # Models
    "branch_sales_forecast",
    "credit_repayment_model",
    "customer_segments",
    # Streams
    "stream_invoice_upsert",
    "stream_daily_close",
    "stream_cancellation_alerts",
    "stream_credit_balances",
    "stream_export_ingest",
    "stream_business_day_sales",
    "stream_tender_totals",
    "stream_till_shifts",
]
