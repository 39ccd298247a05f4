"""Accounts receivable business rules, implemented as DataFrame transformations."""
