"""Relational, validation, numbering, sketch and graph operators built from DataFrame expressions."""
