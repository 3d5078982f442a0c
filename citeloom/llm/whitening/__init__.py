"""PCA whitening: project vectors onto their principal components and scale each component to unit variance."""

from citeloom.llm.whitening.model import (
    Whitening,
    fit_whitening,
    identity_error,
    unwhiten,
    whiten,
)

__all__ = ["Whitening", "fit_whitening", "identity_error", "unwhiten", "whiten"]
