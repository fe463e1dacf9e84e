"""Readers and writers for ledger files, the CSV inbox, stored tables and warehouses."""
