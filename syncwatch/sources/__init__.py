"""Readers and writers for input tables, the warehouse and the relational export."""
