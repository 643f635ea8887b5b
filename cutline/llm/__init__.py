"""Text corpus preparation for language model training, from extraction and filtering to packing and manifests.

Operators take a DataFrame of documents (`doc_id`, `text`), pages (`page_id`, `url`, `html`) or conversation turns
(`conv_id`, `turn`, `role`, `text`). They handle edge cases consistently:

- Null text is treated as an empty string, text is never truncated, and empty input produces empty output.
- Row-level operators preserve all rows and columns. Their output columns overwrite columns of the same name.
- Cross-row operators read only the columns they need and reference rows by ID. They drop rows with a null ID and
  treat rows that share an ID as one document (see `corpus.deduplicate_by_id`). Manifests are the exception,
  since they must account for every row unchanged.
"""
