"""Readers for invoices, payments, CSV exports and the model registry."""
