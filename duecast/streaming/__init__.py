"""Incremental table updates from payments and invoice changes, via batch deliveries or streams."""
