"""Payroll and load audits that reconcile totals and flag suspicious punches."""
