"""Readers for landed tables and stores, and CSV writers for BI exports."""
