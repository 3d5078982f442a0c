"""Credential detection and redaction using a combined DFA for all rules."""

from citeloom.llm.secrets.rules import BASE_RULES, DEFAULT_RULES, SecretRule
from citeloom.llm.secrets.scan import redact_secrets, scan_secrets

__all__ = [
    "BASE_RULES",
    "DEFAULT_RULES",
    "SecretRule",
    "redact_secrets",
    "scan_secrets",
]
