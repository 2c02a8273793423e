"""Batch ETL jobs that transform raw exports (bronze) into clean tables (silver) and rankings (gold)."""
