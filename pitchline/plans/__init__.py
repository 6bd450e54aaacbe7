"""Inspection of physical plans: what a query scans, pushes down and shuffles."""
