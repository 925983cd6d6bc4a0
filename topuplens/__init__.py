"""Recharge KPIs from payment-platform logs, as PySpark batch and streaming jobs."""
