"""Generic DataFrame operators with no invoice-specific logic."""
