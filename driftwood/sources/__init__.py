"""Readers and file manifests: JSON trees, text, CSV and bulk loads."""
