"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column.
Nothing else in the library depends on this package.
"""

from adtally.session import ship_module_to_executors

ship_module_to_executors(__name__)
