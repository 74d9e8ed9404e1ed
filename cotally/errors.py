"""Exceptions for invalid job input and warnings about job results."""


class RejectedLinesError(ValueError):
    """Raised when a job in strict mode encounters a line it cannot parse."""


class EmptyVocabularyError(ValueError):
    """Raised when no word meets the minimum count for training word vectors."""


class NotConvergedWarning(UserWarning):
    """Issued when a fit reaches its maximum number of iterations without converging."""


class LateRowsWarning(UserWarning):
    """Issued when a stream quarantines late rows because their batch was already closed."""
