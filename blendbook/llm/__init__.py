"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with an integer `doc_id` column and a `text` column. These rules apply to every operator;
each operator's docstring covers its specific behaviour:

* Null text is treated as empty. Texts are never truncated, regardless of length.
* Rows with a null `doc_id` cannot be referenced, so they are dropped before processing.
* Rows with a duplicate `doc_id` each get a result, but are treated as one document for counting and ranking.
* Other columns are never inspected, so they cannot cause name collisions.
* An empty corpus produces an empty result with the usual schema.
"""

from blendbook.session import register_pickle_by_value

register_pickle_by_value(__name__)
