"""Text corpus preprocessing for language model training: filtering, deduplication, redaction and tokenization.

Nothing else in the library depends on this package. See ``corpus`` for how its operators handle edge-case rows.
"""

from parcelworks import errors
from parcelworks.session import register_pickle_by_value

register_pickle_by_value(__name__)
register_pickle_by_value(errors.__name__)
