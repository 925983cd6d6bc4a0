"""Column expressions for the platform's text fields.

None of them raises on malformed input or depends on the session time zone.
"""
