"""Declarative cleaning configuration: rule sets, validation checks and record types."""
