"""Text preparation for language model training: cleaning, repair, scoring, mixing, encoding and packing.

Operators take documents as a DataFrame with ``doc_id`` (an integer) and ``text``. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- rows with a null ID are dropped, since they cannot be identified in the output;
- rows are deduplicated by ID, keeping the text that sorts first;
- other columns are ignored, regardless of their names;
- an empty DataFrame produces an empty result.
"""
