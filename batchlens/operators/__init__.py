"""Reusable DataFrame operators, designed so that skewed keys cannot overload a single task."""
