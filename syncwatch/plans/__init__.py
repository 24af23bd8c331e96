"""Scheduled jobs. They share state only through the warehouse, and each is safe to rerun."""
