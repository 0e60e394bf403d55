"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. All operators follow these conventions:

- Except for filters, operators return one row per input row, including duplicates and rows with a null id.
- Row-wise operators keep all input columns, overwriting any with the same name as an output column.
  Operators that compare rows read only the specified columns and return the id alongside their results.
- Texts are processed in full, and empty input produces an empty result with the usual schema.
- Results do not depend on how the input is partitioned.
"""
