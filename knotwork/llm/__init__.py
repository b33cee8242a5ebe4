"""Prepare a text corpus for training language models: extract, filter, deduplicate, mix, encode.

Documents are rows with an integer ``doc_id`` and a ``text``. Every operator processes the full
text, treats null text as an empty string, and returns an empty result for empty input.
"""

from knotwork.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)
