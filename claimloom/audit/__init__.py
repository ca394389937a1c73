"""Audit logging and historical queries over the audit log."""
