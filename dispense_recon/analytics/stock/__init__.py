"""Inventory analytics based on the recorded stock level of each bin."""
