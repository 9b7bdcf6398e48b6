"""Operators that turn a raw corpus into training data for language models.

Documents are rows with a bigint ``doc_id`` and a ``text``; vectors are rows with a bigint ``vec_id`` and an
``embedding``. An operator that passes its input columns through overwrites any that share a name with a column it adds.
Inputs may be evaluated more than once, so they must be deterministic.
"""

from racetrace.workers import register_pickle_by_value

register_pickle_by_value(__name__)
