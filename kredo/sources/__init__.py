"""Readers for the payment tables and their raw export forms."""
