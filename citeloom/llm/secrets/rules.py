"""Secret detection rules."""

from dataclasses import dataclass


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret.

    ``pattern`` is an ASCII regular expression without anchors, lookarounds, lazy quantifiers or
    backreferences. Matches are leftmost-longest and non-overlapping. The secret is the capture group named
    ``secret`` if there is one, otherwise the whole match. Secrets shorter than ``min_length`` characters
    are ignored. Prefer ``min_length`` to counted repetition, which multiplies the number of DFA states.
    """

    kind: str
    pattern: str
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<secret>[A-Za-z0-9+/_.=-]+)""",
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=16),
    # Enforce the length in the DFA, since shorter runs of hex characters appear in nearly every word.
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Published formats of common keys and tokens.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([\r\n]+[A-Za-z0-9+/=]+)*([\r\n]+-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    SecretRule("github", r"(gh[pousr]|github_pat)_[A-Za-z0-9_]+", min_length=40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", min_length=24),
    SecretRule("google", r"AIza[A-Za-z0-9_-]+", min_length=39),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]+", min_length=32),
    SecretRule(
        "jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", min_length=40
    ),
    SecretRule("bearer", r"Bearer +(?P<secret>[A-Za-z0-9+/_.=~-]+)", min_length=24),
    SecretRule(
        "url_password",
        r"://[A-Za-z0-9_.%-]+:(?P<secret>[A-Za-z0-9_.%!$*+=~-]+)@",
        min_length=4,
    ),
)
