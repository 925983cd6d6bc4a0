"""Statistical models of recharge traffic.

Each model reduces orders to sufficient statistics in one distributed pass, then iterates on those.
"""
